SELECT b.branch_name, sum(f.sales_amount)::BIGINT AS total_sales
FROM fact_sales f LEFT JOIN dim_branches b ON f.branch_key = b.branch_key
GROUP BY b.branch_name ORDER BY total_sales DESC NULLS LAST, branch_name NULLS FIRST
