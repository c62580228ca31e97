SELECT * FROM dim_branches
