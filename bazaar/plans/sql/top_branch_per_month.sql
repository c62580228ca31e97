WITH m AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, branch_key, sum(sales_amount)::BIGINT AS total_sales
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.order_month, m.branch_key, b.branch_name, m.total_sales
FROM m LEFT JOIN dim_branches b ON m.branch_key = b.branch_key
QUALIFY rank() OVER (PARTITION BY m.order_month ORDER BY m.total_sales DESC NULLS LAST) = 1
ORDER BY order_month, branch_key NULLS FIRST
