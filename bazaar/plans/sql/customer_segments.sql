WITH per AS (
    SELECT customer_key, sum(sales_amount) AS spend,
           date_diff('month', min(order_date), max(order_date)) AS lifespan
    FROM fact_sales GROUP BY customer_key
)
SELECT CASE WHEN spend > 120000 OR (lifespan > 12 AND spend > 75000) THEN 'VIP'
            WHEN lifespan > 6 AND spend > 20000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       count(customer_key) AS total_customers
FROM per GROUP BY 1 ORDER BY total_customers DESC, customer_segment
