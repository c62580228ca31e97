SELECT CASE WHEN cost < 1000 THEN 'Below 1000' WHEN cost <= 5000 THEN '1000-5000'
            WHEN cost <= 15000 THEN '5000-15000' WHEN cost <= 50000 THEN '15000-50000'
            ELSE 'Above 50000' END AS cost_range, count(*) AS total_products
FROM dim_products WHERE cost IS NOT NULL GROUP BY 1 ORDER BY total_products DESC, cost_range
