SELECT DISTINCT city FROM dim_customers ORDER BY city NULLS FIRST
