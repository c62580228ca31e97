SELECT min(order_date) AS first_order, max(order_date) AS last_order,
       date_diff('month', min(order_date), max(order_date)) AS order_range_months FROM fact_sales
