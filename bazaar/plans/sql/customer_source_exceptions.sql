WITH c AS (SELECT *, upper(rtrim(cst_key)) AS number FROM s_customers),
d AS (SELECT *, upper(rtrim(CID)) AS number FROM s_demographics),
found AS (
    SELECT 'no demographics' AS issue, cst_id::VARCHAR AS reference FROM c WHERE NOT EXISTS (FROM d WHERE d.number = c.number)
    UNION ALL
    SELECT 'no region', cst_id::VARCHAR FROM c WHERE NOT EXISTS (FROM s_regions r WHERE r.CID = c.cst_id)
    UNION ALL
    SELECT 'gender differs', cst_id::VARCHAR FROM c JOIN d USING (number)
    WHERE (cst_gndr, GEN) IN (('Male', 'Female'), ('Female', 'Male'))
    UNION ALL
    SELECT 'demographics only', number FROM d WHERE NOT EXISTS (FROM c WHERE d.number = c.number)
    UNION ALL
    SELECT 'region only', CID::VARCHAR FROM s_regions r WHERE NOT EXISTS (FROM c WHERE r.CID = c.cst_id)
    UNION ALL
    SELECT 'sales only', sls_cust_id::VARCHAR FROM s_sales s WHERE NOT EXISTS (FROM c WHERE s.sls_cust_id = c.cst_id)
)
SELECT issue, reference, count(*) AS records FROM found GROUP BY ALL
