SELECT strftime(order_date, '%Y-%b') AS order_date, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
