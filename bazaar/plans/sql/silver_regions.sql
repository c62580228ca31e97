SELECT * FROM s_regions
