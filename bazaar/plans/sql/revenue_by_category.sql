SELECT p.category_name, sum(f.sales_amount)::BIGINT AS total_sales
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category_name ORDER BY total_sales DESC NULLS LAST, category_name NULLS FIRST
