WITH line AS (
    SELECT date_trunc('month', f.order_date)::DATE AS order_month, b.branch_name, p.category_name, c.city, f.*
    FROM fact_sales f LEFT JOIN dim_branches b USING (branch_key) LEFT JOIN dim_products p ON f.product_key = p.product_key
    LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
)
SELECT order_month, branch_name, category_name, city, grouping(order_month) = 1 AS all_months,
       grouping(branch_name) = 1 AS all_branches, grouping(category_name) = 1 AS all_categories, grouping(city) = 1 AS all_cities,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM line GROUP BY CUBE (order_month, branch_name, category_name, city)
