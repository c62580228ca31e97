SELECT gender, count(customer_key) AS total_customers FROM dim_customers GROUP BY gender ORDER BY total_customers DESC, gender NULLS FIRST
