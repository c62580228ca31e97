SELECT regexp_replace(CID, '^[Oo][Ll][Dd]', '') AS CID, BDATE, GEN, dwh_batch_name,
       CAST(dwh_added_time AS TIMESTAMP) AS dwh_added_time
FROM customer_demographics
QUALIFY rank() OVER (PARTITION BY regexp_replace(CID, '^[Oo][Ll][Dd]', '') ORDER BY dwh_added_time DESC) = 1
