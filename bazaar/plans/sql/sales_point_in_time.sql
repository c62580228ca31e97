SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales AS sales_amount,
       v.prd_id, v.prd_cost, v.prd_start_dt, v.prd_end_dt
FROM (SELECT *, row_number() OVER () AS line_id FROM s_sales) s
LEFT JOIN LATERAL (
    SELECT p.prd_id, p.prd_cost, p.prd_start_dt, p.prd_end_dt FROM s_products p
    WHERE upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key))
      AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
    ORDER BY p.prd_start_dt DESC, p.prd_id DESC LIMIT 1) v ON TRUE
