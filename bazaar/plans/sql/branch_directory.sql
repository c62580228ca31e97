SELECT city, branch_name, open_date FROM dim_branches ORDER BY city NULLS FIRST, branch_name NULLS FIRST, open_date NULLS FIRST
