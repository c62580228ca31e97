SELECT c.customer_key, c.first_name, c.last_name, sum(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name HAVING c.customer_key IS NOT NULL
ORDER BY total_revenue DESC NULLS LAST, customer_key LIMIT 10
