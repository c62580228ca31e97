SELECT category_name, count(product_key) AS total_products FROM dim_products GROUP BY category_name ORDER BY total_products DESC, category_name NULLS FIRST
