SELECT year(order_date)::BIGINT AS order_year, month(order_date)::BIGINT AS order_month,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL ORDER BY 1, 2
