SELECT c.city, sum(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.city ORDER BY total_revenue DESC NULLS LAST, city NULLS FIRST
