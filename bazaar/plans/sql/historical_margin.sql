SELECT date_trunc('month', l.sls_order_dt)::DATE AS order_month, k.CAT AS category_name,
       coalesce(sum(l.sls_sales), 0)::BIGINT AS total_sales,
       coalesce(sum(l.sls_sales) FILTER (l.unit * l.sls_quantity IS NOT NULL), 0)::BIGINT AS costed_sales,
       coalesce(sum(l.unit * l.sls_quantity) FILTER (l.sls_sales IS NOT NULL), 0)::BIGINT AS cost,
       (coalesce(sum(l.sls_sales) FILTER (l.unit * l.sls_quantity IS NOT NULL), 0)
        - coalesce(sum(l.unit * l.sls_quantity) FILTER (l.sls_sales IS NOT NULL), 0))::BIGINT AS margin
FROM (SELECT s.*, (SELECT p.prd_cost FROM s_products p
                   WHERE upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key)) AND p.prd_start_dt <= s.sls_order_dt
                     AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)) AS unit
      FROM s_sales s WHERE s.sls_order_dt IS NOT NULL) l
LEFT JOIN s_categories k ON upper(rtrim(substr(l.sls_prd_key, 1, 7))) = upper(rtrim(k.ID))
GROUP BY ALL
