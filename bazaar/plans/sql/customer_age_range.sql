SELECT min(birthdate) AS oldest_birthdate, date_diff('year', min(birthdate), DATE '2026-01-15') AS oldest_age,
       max(birthdate) AS youngest_birthdate, date_diff('year', max(birthdate), DATE '2026-01-15') AS youngest_age
FROM dim_customers
