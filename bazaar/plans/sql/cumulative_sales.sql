WITH m AS (
    SELECT date_trunc('month', order_date)::DATE AS order_date, sum(sales_amount)::BIGINT AS total_sales,
           CASE WHEN count(price) > 0 THEN trunc(sum(price) / count(price)) END::BIGINT AS avg_price
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, total_sales,
       sum(total_sales) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total_sales,
       trunc(sum(avg_price) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / nullif(count(avg_price) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0))::BIGINT
           AS moving_average_price
FROM m ORDER BY order_date
