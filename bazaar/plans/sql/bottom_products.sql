SELECT * FROM (SELECT f.product_key, p.product_name, sum(f.sales_amount)::BIGINT AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY f.product_key, p.product_name) ORDER BY total_sales ASC NULLS FIRST, product_key NULLS FIRST LIMIT 5
