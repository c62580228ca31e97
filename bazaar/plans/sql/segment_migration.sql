WITH dated AS (
    SELECT customer_key, sales_amount, order_date, date_trunc('quarter', order_date)::DATE AS quarter_start
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
),
quarters AS (
    SELECT quarter_start, lag(quarter_start) OVER (ORDER BY quarter_start) AS previous
    FROM (SELECT DISTINCT quarter_start FROM dated)
),
states AS (
    SELECT q.quarter_start, d.customer_key, sum(d.sales_amount) AS spend,
           date_diff('month', min(d.order_date), max(d.order_date)) AS lifespan
    FROM quarters q JOIN dated d ON d.quarter_start <= q.quarter_start GROUP BY ALL
),
segments AS (
    SELECT quarter_start, customer_key,
           CASE WHEN spend > 120000 OR (lifespan > 12 AND spend > 75000) THEN 'VIP'
                WHEN lifespan > 6 AND spend > 20000 THEN 'Regular' ELSE 'New' END AS segment
    FROM states
)
SELECT s.quarter_start, p.segment AS from_segment, s.segment AS to_segment, count(*) AS customers
FROM segments s JOIN quarters q USING (quarter_start)
LEFT JOIN segments p ON p.quarter_start = q.previous AND p.customer_key = s.customer_key
GROUP BY ALL ORDER BY s.quarter_start, from_segment NULLS FIRST, to_segment
