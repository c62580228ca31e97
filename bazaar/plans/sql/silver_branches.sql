SELECT * FROM s_branches
