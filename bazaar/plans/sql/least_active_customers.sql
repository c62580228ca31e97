SELECT c.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_orders, customer_key NULLS FIRST LIMIT 5
