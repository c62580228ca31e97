SELECT c.customer_key, c.first_name, c.last_name, sum(f.sales_amount)::BIGINT AS total_sales
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_sales DESC NULLS LAST, customer_key NULLS FIRST
