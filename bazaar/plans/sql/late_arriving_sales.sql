WITH d AS (
    SELECT dwh_batch_name, min(dwh_added_time) AS arrival FROM store_sales GROUP BY 1
), judged AS (
    SELECT dwh_batch_name, arrival,
           CAST(date_trunc('month', CAST(arrival AS DATE)) - INTERVAL 1 MONTH AS DATE) AS covered_month
    FROM d WHERE arrival > (SELECT min(arrival) FROM d)
), lines AS (
    SELECT j.dwh_batch_name, j.arrival, j.covered_month, s.sls_order_dt AS order_date,
           date_diff('month', date_trunc('month', s.sls_order_dt), j.covered_month) AS gap
    FROM s_sales s JOIN judged j USING (dwh_batch_name)
)
SELECT dwh_batch_name AS batch_name, covered_month, count(*) AS lines, count(order_date) AS dated_lines,
       count(*) FILTER (WHERE gap > 0) AS late_lines, max(gap) FILTER (WHERE gap > 0) AS max_months_late
FROM lines GROUP BY dwh_batch_name, covered_month ORDER BY min(arrival)
