SELECT min(start_date) AS first_product_date, max(start_date) AS last_product_date FROM dim_products
