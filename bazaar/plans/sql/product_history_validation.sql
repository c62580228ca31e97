SELECT min(prd_key) AS prd_key, count(*) AS version_count,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_count,
       count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS inverted_count,
       count(*) - count(DISTINCT (prd_id, prd_nm, prd_cost, prd_line, prd_start_dt)) AS repeated_count,
       count(*) FILTER (WHERE prd_end_dt IS NULL) = 1
         AND count(*) FILTER (WHERE prd_end_dt < prd_start_dt) = 0
         AND count(*) = count(DISTINCT (prd_id, prd_nm, prd_cost, prd_line, prd_start_dt)) AS valid
FROM s_products GROUP BY upper(prd_key)
