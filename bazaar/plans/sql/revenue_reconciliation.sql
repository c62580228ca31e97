WITH lines AS (
    SELECT r.dwh_batch_name, r.dwh_added_time, r.sls_sales AS source, c.sls_sales AS amount, c.sls_order_dt IS NOT NULL AS dated,
           d.customer_id IS NOT NULL AS known, d.birthdate IS NOT NULL AS aged
    FROM (SELECT *, row_number() OVER () AS line FROM store_sales) r
    JOIN (SELECT *, row_number() OVER () AS line FROM s_sales) c USING (line)
    LEFT JOIN dim_customers d ON r.sls_cust_id = d.customer_id
),
sums AS (
    SELECT dwh_batch_name AS batch_name, min(dwh_added_time) AS arrival, coalesce(sum(source), 0) AS source_sales, coalesce(sum(amount), 0) AS fact_sales,
           coalesce(sum(amount) FILTER (WHERE NOT dated), 0) AS undated, coalesce(sum(amount) FILTER (WHERE dated AND NOT known), 0) AS no_customer,
           coalesce(sum(amount) FILTER (WHERE dated AND known), 0) AS product_report,
           coalesce(sum(amount) FILTER (WHERE dated AND known AND NOT aged), 0) AS no_birthdate,
           coalesce(sum(amount) FILTER (WHERE dated AND aged), 0) AS customer_report
    FROM lines GROUP BY 1
)
SELECT batch_name, source_sales, fact_sales - source_sales AS repaired, fact_sales, undated, no_customer, product_report, no_birthdate, customer_report
FROM sums ORDER BY arrival, batch_name
