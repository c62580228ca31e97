SELECT DISTINCT category_name, sub_category, product_name FROM dim_products
ORDER BY category_name NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST
