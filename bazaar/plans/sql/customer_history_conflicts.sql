SELECT n.cst_id, n.dwh_batch_name AS batch_name, n.cst_create_date AS incoming_create_date,
       f.cst_create_date AS stored_create_date, f.dwh_batch_name AS stored_batch_name,
       CASE WHEN n.cst_create_date IS NULL THEN 'undated incoming'
            WHEN f.cst_create_date IS NULL THEN 'undated stored'
            ELSE 'older than stored' END AS reason
FROM s_customers_seq n
JOIN s_customers_fold f ON f.cst_id = n.cst_id AND f.seq = n.seq - 1
WHERE n.cst_create_date IS NULL OR f.cst_create_date IS NULL OR n.cst_create_date < f.cst_create_date
ORDER BY n.cst_id, batch_name
