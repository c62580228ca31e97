SELECT p.category_name, sum(f.sales_amount)::BIGINT AS revenue, sum(p.cost * f.quantity)::BIGINT AS cost,
       (sum(f.sales_amount) - sum(p.cost * f.quantity))::BIGINT AS margin
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE p.cost IS NOT NULL GROUP BY p.category_name ORDER BY margin DESC NULLS LAST, category_name NULLS FIRST
