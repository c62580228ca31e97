WITH g AS (
    SELECT p.category_name, sum(f.sales_amount)::BIGINT AS category_sales FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1
), t AS (SELECT *, sum(category_sales) OVER ()::BIGINT AS overall_sales FROM g),
h AS (SELECT *, (20000 * category_sales::HUGEINT + overall_sales) // (2 * overall_sales) AS hundredths FROM t)
SELECT category_name, category_sales, overall_sales,
       CASE WHEN hundredths % 100 = 0 THEN printf('%d', hundredths // 100)
            WHEN hundredths % 10 = 0 THEN printf('%d.%d', hundredths // 100, (hundredths % 100) // 10)
            ELSE printf('%d.%02d', hundredths // 100, hundredths % 100) END || '%' AS percentage_of_total
FROM h ORDER BY category_sales DESC NULLS LAST, category_name NULLS FIRST
