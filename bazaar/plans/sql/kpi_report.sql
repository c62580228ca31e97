SELECT 'total_sales' AS measure_name, sum(sales_amount)::BIGINT AS measure_value FROM fact_sales
UNION ALL SELECT 'total_quantity', sum(quantity)::BIGINT FROM fact_sales
UNION ALL SELECT 'Average Price', (sum(price) // count(price))::BIGINT FROM fact_sales
UNION ALL SELECT 'Total Orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Products', count(DISTINCT product_key) FROM dim_products
UNION ALL SELECT 'Total Branches', count(branch_key) FROM dim_branches
UNION ALL SELECT 'Total Customers', count(customer_key) FROM dim_customers
