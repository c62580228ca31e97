SELECT city, count(customer_key) AS total_customers FROM dim_customers GROUP BY city ORDER BY total_customers DESC, city NULLS FIRST
