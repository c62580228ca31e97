SELECT *, dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS product_rank
FROM (SELECT f.product_key, p.product_name, sum(f.sales_amount)::BIGINT AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY f.product_key, p.product_name) QUALIFY product_rank <= 5 ORDER BY product_rank, product_key NULLS FIRST
