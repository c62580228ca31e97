SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date, dwh_batch_name
FROM s_customers_clean
QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, dwh_added_time DESC, cst_key DESC NULLS LAST,
             cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
             cst_gndr DESC NULLS LAST, dwh_batch_name DESC NULLS LAST) = 1
