WITH g AS (
    SELECT b.branch_name, sum(f.sales_amount)::BIGINT AS branch_sales FROM fact_sales f LEFT JOIN dim_branches b ON f.branch_key = b.branch_key GROUP BY 1
), t AS (SELECT *, sum(branch_sales) OVER ()::BIGINT AS overall_sales FROM g),
h AS (SELECT *, (20000 * branch_sales::HUGEINT + overall_sales) // (2 * overall_sales) AS hundredths FROM t)
SELECT branch_name, branch_sales, overall_sales,
       CASE WHEN hundredths % 100 = 0 THEN printf('%d', hundredths // 100)
            WHEN hundredths % 10 = 0 THEN printf('%d.%d', hundredths // 100, (hundredths % 100) // 10)
            ELSE printf('%d.%02d', hundredths // 100, hundredths % 100) END || '%' AS percentage_of_total
FROM h ORDER BY branch_sales DESC NULLS LAST, branch_name NULLS FIRST
