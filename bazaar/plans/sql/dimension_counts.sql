SELECT (SELECT count(DISTINCT product_key) FROM dim_products) AS total_products,
       (SELECT count(branch_key) FROM dim_branches) AS total_branches,
       (SELECT count(customer_key) FROM dim_customers) AS total_customers
