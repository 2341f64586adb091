SELECT DISTINCT country FROM dim_customers
