WITH bought AS (
    SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS active_month
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
),
cohort AS (SELECT customer_key, min(active_month) AS cohort_month FROM bought GROUP BY customer_key),
member AS (SELECT c.city, h.* FROM cohort h JOIN dim_customers c USING (customer_key)),
grid AS (
    SELECT city, cohort_month, count(*) AS cohort_size,
           unnest(range(0, date_diff('month', cohort_month, (SELECT max(active_month) FROM bought)) + 1)) AS months_since
    FROM member GROUP BY city, cohort_month
),
again AS (
    SELECT city, cohort_month, date_diff('month', cohort_month, active_month) AS months_since, count(*) AS active
    FROM member JOIN bought USING (customer_key) GROUP BY ALL
)
SELECT g.city, g.cohort_month, g.months_since, g.cohort_size, coalesce(a.active, 0) AS active_customers,
       coalesce(a.active, 0) / g.cohort_size AS retention_rate
FROM grid g LEFT JOIN again a
  ON g.city IS NOT DISTINCT FROM a.city AND g.cohort_month = a.cohort_month AND g.months_since = a.months_since
