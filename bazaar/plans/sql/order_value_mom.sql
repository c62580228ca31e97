WITH m AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, sum(sales_amount)::BIGINT AS total_sales,
           count(DISTINCT order_number) AS total_orders
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
), a AS (SELECT *, CASE WHEN total_orders > 0 THEN trunc(total_sales / total_orders) END::BIGINT AS avg_order_value FROM m)
SELECT *, lag(avg_order_value) OVER (ORDER BY order_month) AS prev_avg_order_value,
       avg_order_value - lag(avg_order_value) OVER (ORDER BY order_month) AS mom_change
FROM a ORDER BY order_month
