SELECT b.branch_name, count(*) AS total_orders
FROM fact_sales f LEFT JOIN dim_branches b ON f.branch_key = b.branch_key
GROUP BY b.branch_name ORDER BY total_orders DESC, branch_name NULLS FIRST LIMIT 3
