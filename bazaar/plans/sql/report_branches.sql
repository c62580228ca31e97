WITH per AS (
    SELECT branch_key, count(DISTINCT order_number) AS orders, sum(sales_amount) AS sales
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY branch_key
), b AS (
    SELECT d.*, date_diff('year', d.open_date, DATE '2026-01-15') AS lifespan_year,
           date_diff('month', d.open_date, DATE '2026-01-15') AS span,
           coalesce(per.orders, 0) AS total_orders, coalesce(per.sales, 0)::BIGINT AS total_sales
    FROM dim_branches d LEFT JOIN per ON d.branch_key = per.branch_key
)
SELECT branch_key, branch_name, city, open_date, lifespan_year, total_orders, total_sales,
       CASE WHEN span = 0 THEN total_orders ELSE trunc(total_orders / span) END::BIGINT AS avg_orders_per_month,
       CASE WHEN total_orders = 0 THEN 0 ELSE trunc(total_sales / total_orders) END::BIGINT AS avg_order_price,
       CASE WHEN lifespan_year = 0 THEN total_sales ELSE trunc(total_sales / lifespan_year) END::BIGINT AS avg_yearly_revenue
FROM b ORDER BY branch_key NULLS FIRST
