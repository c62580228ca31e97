WITH last_version AS (
    SELECT *, min(prd_key) OVER same AS shown, min(prd_start_dt) OVER same AS first_start
    FROM s_products_clean WINDOW same AS (PARTITION BY upper(rtrim(prd_key)))
    QUALIFY row_number() OVER (PARTITION BY upper(rtrim(prd_key)) ORDER BY prd_start_dt DESC NULLS LAST,
        prd_id DESC NULLS LAST, prd_nm DESC NULLS LAST, source_end_dt DESC NULLS LAST) = 1
)
SELECT v.shown AS product_number, v.prd_nm AS product_name, v.first_start AS first_start_date, v.source_end_dt AS end_date,
       v.source_end_dt IS NOT NULL AS discontinued, max(s.sls_order_dt) AS last_sale_date,
       coalesce(sum(s.sls_sales), 0)::BIGINT AS total_sales,
       coalesce(sum(s.sls_sales) FILTER (s.sls_order_dt > v.source_end_dt), 0)::BIGINT AS sales_after_end
FROM last_version v LEFT JOIN s_sales s ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(v.prd_key))
GROUP BY v.shown, v.prd_nm, v.first_start, v.source_end_dt
