WITH item AS (
    SELECT DISTINCT order_number, product_key FROM fact_sales WHERE order_number IS NOT NULL AND product_key IS NOT NULL
),
held AS (SELECT product_key, count(*) AS orders FROM item GROUP BY product_key),
pair AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
    FROM item a JOIN item b ON a.order_number = b.order_number AND a.product_key < b.product_key
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT product_a, product_b, pa.product_name AS name_a, pb.product_name AS name_b, orders_together,
       ha.orders AS orders_a, hb.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_number) FROM item)::DOUBLE / (ha.orders * hb.orders) AS lift
FROM pair JOIN held ha ON product_a = ha.product_key JOIN held hb ON product_b = hb.product_key
JOIN dim_products pa ON product_a = pa.product_key JOIN dim_products pb ON product_b = pb.product_key
WHERE lift > 1
