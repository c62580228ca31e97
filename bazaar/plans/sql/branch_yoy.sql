WITH y AS (
    SELECT year(f.order_date)::BIGINT AS order_year, b.branch_name, sum(f.sales_amount)::BIGINT AS current_sales
    FROM fact_sales f LEFT JOIN dim_branches b ON f.branch_key = b.branch_key
    WHERE f.order_date IS NOT NULL GROUP BY ALL
), z AS (
    SELECT *, trunc(sum(current_sales) OVER (PARTITION BY branch_name) / nullif(count(current_sales) OVER (PARTITION BY branch_name), 0))::BIGINT AS avg_sales,
           lag(current_sales) OVER (PARTITION BY branch_name ORDER BY order_year) AS pr_year_sales
    FROM y
)
SELECT order_year, branch_name, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       pr_year_sales, current_sales - pr_year_sales AS diff_pr_year_sales,
       CASE WHEN current_sales - pr_year_sales > 0 THEN 'Increase' WHEN current_sales - pr_year_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS pr_year_change
FROM z ORDER BY branch_name NULLS FIRST, order_year
