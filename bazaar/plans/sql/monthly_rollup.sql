SELECT order_date, total_sales, total_quantity, total_orders, total_customers FROM (
    SELECT strftime(date_trunc('month', order_date), '%Y-%m-%d') AS order_date, 0 AS is_total, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT 'Total', 1, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
    FROM fact_sales WHERE order_date IS NOT NULL HAVING count(*) > 0
) ORDER BY is_total, order_date
