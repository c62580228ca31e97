WITH last_version AS (
    SELECT upper(rtrim(prd_key)) AS k, prd_key AS product_number, source_end_dt FROM s_products_clean
    WHERE prd_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(rtrim(prd_key))
                               ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
                                        dwh_added_time DESC NULLS LAST, prd_key DESC, source_end_dt DESC NULLS LAST) = 1
)
SELECT date_trunc('month', s.sls_order_dt)::DATE AS order_month, l.product_number,
       sum(s.sls_sales) AS total_sales, sum(s.sls_quantity) AS total_quantity
FROM s_sales s JOIN last_version l ON upper(rtrim(s.sls_prd_key)) = l.k
WHERE s.sls_order_dt IS NOT NULL AND l.source_end_dt IS NOT NULL
GROUP BY ALL
