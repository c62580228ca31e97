WITH v AS (
    SELECT prd_key, prd_id, prd_start_dt, prd_cost AS cost,
           lag(prd_cost) OVER w AS previous_cost, row_number() OVER w AS n
    FROM s_products_clean
    WINDOW w AS (PARTITION BY upper(prd_key) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
                 dwh_added_time NULLS FIRST)
)
SELECT prd_key, prd_id, prd_start_dt, previous_cost, cost,
       round((cost - previous_cost)::DECIMAL(38, 0) * 100 / previous_cost::DECIMAL(38, 0), 2)::DOUBLE AS change_pct
FROM v WHERE n > 1
ORDER BY prd_key, prd_start_dt, prd_id
