SELECT sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       (sum(price) // count(price))::BIGINT AS avg_price, count(order_number) AS total_order_lines,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM fact_sales
