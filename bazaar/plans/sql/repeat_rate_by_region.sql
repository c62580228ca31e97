WITH per AS (
    SELECT c.city, f.customer_key, count(DISTINCT f.order_number) AS orders
    FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2
)
SELECT city, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM per GROUP BY city ORDER BY city NULLS FIRST
