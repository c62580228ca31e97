SELECT min(open_date) AS first_open_branch, max(open_date) AS last_open_branch FROM dim_branches
