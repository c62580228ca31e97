SELECT category_name, CASE WHEN count(cost) > 0 THEN trunc(sum(cost) / count(cost)) END::BIGINT AS avg_cost
FROM dim_products GROUP BY category_name ORDER BY avg_cost DESC NULLS LAST, category_name NULLS FIRST
