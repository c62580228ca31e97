-- Silver tables and gold views over the raw feeds, as common table expressions.
-- Silver upserts: per key the latest drop's row (ties on the remaining columns,
-- descending); NULL keys keep one row per drop.
s_categories_clean AS (
    SELECT trim(ID) AS ID, trim(CAT) AS CAT, trim(SUBCAT) AS SUBCAT, trim(WARRANTY) AS WARRANTY,
           dwh_batch_name, dwh_added_time
    FROM category_ref
),
s_categories AS (
    SELECT ID, CAT, SUBCAT, WARRANTY, dwh_batch_name FROM (
        SELECT *, row_number() OVER (
            PARTITION BY upper(rtrim(ID)), CASE WHEN ID IS NULL THEN dwh_batch_name END
            ORDER BY dwh_added_time DESC, ID DESC NULLS LAST, CAT DESC NULLS LAST, SUBCAT DESC NULLS LAST,
                     WARRANTY DESC NULLS LAST, dwh_batch_name DESC NULLS LAST) AS rn
        FROM s_categories_clean) WHERE rn = 1
),
s_demographics_clean AS (
    SELECT regexp_replace(CID, '^[Oo][Ll][Dd]', '') AS CID, BDATE,
           CASE upper(trim(GEN)) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
                                 WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS GEN,
           dwh_batch_name, dwh_added_time
    FROM customer_demographics
),
s_demographics AS (
    SELECT CID, BDATE, GEN, dwh_batch_name FROM (
        SELECT *, row_number() OVER (
            PARTITION BY upper(rtrim(CID)), CASE WHEN CID IS NULL THEN dwh_batch_name END
            ORDER BY dwh_added_time DESC, CID DESC NULLS LAST, BDATE DESC NULLS LAST, GEN DESC NULLS LAST,
                     dwh_batch_name DESC NULLS LAST) AS rn
        FROM s_demographics_clean) WHERE rn = 1
),
s_regions_clean AS (
    SELECT CASE WHEN regexp_full_match(trim(substr(trim(CID), 4)), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(substr(trim(CID), 4)) AS BIGINT) END AS CID,
           CASE upper(trim(REGION))
                WHEN 'CAIRO' THEN 'Cairo' WHEN 'CAI' THEN 'Cairo'
                WHEN 'GIZA' THEN 'Giza' WHEN 'GZ' THEN 'Giza'
                WHEN 'ALEXANDRIA' THEN 'Alexandria' WHEN 'ALEX' THEN 'Alexandria' WHEN 'ALX' THEN 'Alexandria'
                WHEN 'QALYUBIA' THEN 'Qalyubia' WHEN 'QALYOUBIA' THEN 'Qalyubia'
                WHEN 'SHARQIA' THEN 'Sharqia' WHEN 'EL-SHARQIA' THEN 'Sharqia'
                WHEN 'DAKAHLIA' THEN 'Dakahlia' WHEN 'MANSOURA GOV' THEN 'Dakahlia'
                WHEN 'GHARBIA' THEN 'Gharbia' WHEN 'MONUFIA' THEN 'Monufia'
                ELSE 'n/a' END AS REGION,
           dwh_batch_name, dwh_added_time
    FROM customer_region
),
s_regions AS (
    SELECT CID, REGION, dwh_batch_name FROM (
        SELECT *, row_number() OVER (
            PARTITION BY CID, CASE WHEN CID IS NULL THEN dwh_batch_name END
            ORDER BY dwh_added_time DESC, CID DESC NULLS LAST, REGION DESC NULLS LAST,
                     dwh_batch_name DESC NULLS LAST) AS rn
        FROM s_regions_clean) WHERE rn = 1
),
s_branches_clean AS (
    SELECT branch_id, trim(branch_name) AS branch_name, trim(city) AS city, open_date,
           dwh_batch_name, dwh_added_time
    FROM store_branches
),
s_branches AS (
    SELECT branch_id, branch_name, city, open_date, dwh_batch_name FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, CASE WHEN branch_id IS NULL THEN dwh_batch_name END
            ORDER BY dwh_added_time DESC, branch_id DESC NULLS LAST, branch_name DESC NULLS LAST,
                     city DESC NULLS LAST, open_date DESC NULLS LAST, dwh_batch_name DESC NULLS LAST) AS rn
        FROM s_branches_clean) WHERE rn = 1
),
-- Customers: a stored row is replaced only by a row dated on or after it; a NULL
-- date on either side blocks. Replayed drop by drop with a recursive fold.
s_customers_clean AS (
    SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
           CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'SINGLE' THEN 'Single'
                WHEN 'M' THEN 'Married' WHEN 'MARRIED' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
           CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
                WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
           cst_create_date, dwh_batch_name, dwh_added_time
    FROM store_customers
),
s_customers_per_drop AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id, dwh_batch_name
            ORDER BY cst_create_date DESC NULLS LAST, dwh_added_time DESC, cst_key DESC NULLS LAST,
                     cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                     cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
        FROM s_customers_clean) WHERE rn = 1
),
s_customers_seq AS (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY dwh_added_time) AS seq
    FROM s_customers_per_drop WHERE cst_id IS NOT NULL
),
s_customers_fold AS (
    SELECT cst_id, seq, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, dwh_batch_name FROM s_customers_seq WHERE seq = 1
    UNION ALL
    SELECT f.cst_id, n.seq,
           CASE WHEN accept THEN n.cst_key ELSE f.cst_key END AS cst_key,
           CASE WHEN accept THEN n.cst_firstname ELSE f.cst_firstname END AS cst_firstname,
           CASE WHEN accept THEN n.cst_lastname ELSE f.cst_lastname END AS cst_lastname,
           CASE WHEN accept THEN n.cst_marital_status ELSE f.cst_marital_status END AS cst_marital_status,
           CASE WHEN accept THEN n.cst_gndr ELSE f.cst_gndr END AS cst_gndr,
           CASE WHEN accept THEN n.cst_create_date ELSE f.cst_create_date END AS cst_create_date,
           CASE WHEN accept THEN n.dwh_batch_name ELSE f.dwh_batch_name END AS dwh_batch_name
    FROM s_customers_fold f
    JOIN s_customers_seq n ON n.cst_id = f.cst_id AND n.seq = f.seq + 1,
    LATERAL (SELECT n.cst_create_date IS NOT NULL AND f.cst_create_date IS NOT NULL
                    AND n.cst_create_date >= f.cst_create_date AS accept)
),
s_customers_best AS (
    SELECT * FROM s_customers_fold
    QUALIFY seq = max(seq) OVER (PARTITION BY cst_id)
),
s_customers AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
           dwh_batch_name
    FROM s_customers_best
    UNION ALL
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
           dwh_batch_name
    FROM s_customers_per_drop WHERE cst_id IS NULL
),
s_products_clean AS (
    SELECT prd_id, trim(prd_key) AS prd_key, substr(trim(prd_key), 1, 7) AS general_prd_key,
           trim(prd_nm) AS prd_nm, CASE WHEN prd_cost > 0 THEN prd_cost END AS prd_cost,
           CASE upper(rtrim(prd_line)) WHEN 'M' THEN 'Mobile Devices' WHEN 'C' THEN 'Computers'
                WHEN 'G' THEN 'Gaming' WHEN 'D' THEN 'Displays' WHEN 'A' THEN 'Accessories'
                ELSE 'n/a' END AS prd_line,
           prd_start_dt, prd_end_dt AS source_end_dt, dwh_batch_name, dwh_added_time
    FROM store_products
),
s_products AS (
    SELECT prd_id, prd_key, general_prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
           CAST(lead(prd_start_dt) OVER (
                PARTITION BY upper(prd_key)
                ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, dwh_added_time NULLS FIRST)
                - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
           dwh_batch_name
    FROM s_products_clean
),
s_sales AS (
    SELECT sls_ord_num, trim(sls_prd_key) AS sls_prd_key, sls_cust_id, sls_store_id,
           CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR (sls_sales <> sls_quantity * abs(sls_price) AND sls_price <> 0)
                THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
           sls_quantity,
           CASE WHEN sls_price IS NULL OR sls_price <= 0
                THEN CASE WHEN sls_quantity <> 0 THEN trunc(sls_sales / sls_quantity) END
                ELSE sls_price END::BIGINT AS sls_price,
           dwh_batch_name
    FROM store_sales
),
dim_customers AS (
    SELECT row_number() OVER (ORDER BY c.cst_id NULLS FIRST, c.cst_key NULLS FIRST, c.cst_firstname NULLS FIRST,
                                       c.cst_lastname NULLS FIRST, c.cst_create_date NULLS FIRST,
                                       c.dwh_batch_name NULLS FIRST) AS customer_key,
           c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, r.REGION AS city, c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr IS NOT NULL AND c.cst_gndr <> 'n/a' THEN c.cst_gndr
                ELSE coalesce(d.GEN, 'n/a') END AS gender,
           d.BDATE AS birthdate, c.cst_create_date AS create_date
    FROM s_customers c
    LEFT JOIN s_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.CID))
    LEFT JOIN s_regions r ON c.cst_id = r.CID
),
dim_products AS (
    SELECT row_number() OVER (ORDER BY p.prd_start_dt NULLS FIRST, p.prd_key NULLS FIRST, p.prd_id NULLS FIRST)
               AS product_key,
           p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           k.ID AS category_id, k.CAT AS category_name, k.SUBCAT AS sub_category, k.WARRANTY AS warranty,
           p.prd_cost AS cost, p.prd_start_dt AS start_date
    FROM s_products p
    LEFT JOIN s_categories k ON upper(rtrim(p.general_prd_key)) = upper(rtrim(k.ID))
    WHERE p.prd_end_dt IS NULL
),
dim_branches AS (
    SELECT branch_id AS branch_key, branch_name, city, open_date FROM s_branches
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_store_id AS branch_key,
           s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
           s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
    FROM s_sales s
    LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
    LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
