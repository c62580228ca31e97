WITH raw AS (
    SELECT s.dwh_batch_name, s.dwh_added_time,
           s.sls_sales IS DISTINCT FROM c.sls_sales AS amount_changed,
           s.sls_price IS DISTINCT FROM c.sls_price AS price_changed,
           c.sls_order_dt IS NULL AS undated,
           upper(rtrim(trim(s.sls_prd_key))) AS pk, s.sls_cust_id, s.sls_store_id
    FROM (SELECT *, row_number() OVER () AS line FROM store_sales) s
    JOIN (SELECT *, row_number() OVER () AS line FROM s_sales) c USING (line)
)
SELECT dwh_batch_name, count(*) AS lines,
       count(*) FILTER (WHERE amount_changed) AS amount_repaired,
       count(*) FILTER (WHERE price_changed) AS price_repaired,
       count(*) FILTER (WHERE undated) AS order_date_missing,
       count(*) FILTER (WHERE pk IS NULL OR pk NOT IN (SELECT upper(rtrim(prd_key)) FROM s_products
                                                      WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL)) AS unknown_product,
       count(*) FILTER (WHERE sls_cust_id IS NULL OR sls_cust_id NOT IN (SELECT cst_id FROM s_customers
                                                                         WHERE cst_id IS NOT NULL)) AS unknown_customer,
       count(*) FILTER (WHERE sls_store_id IS NULL OR sls_store_id NOT IN (SELECT branch_id FROM s_branches
                                                                           WHERE branch_id IS NOT NULL)) AS unknown_branch
FROM raw GROUP BY dwh_batch_name ORDER BY min(dwh_added_time)
