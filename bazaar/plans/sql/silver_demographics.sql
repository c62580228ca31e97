SELECT * FROM s_demographics
