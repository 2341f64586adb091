SELECT category, COUNT(*) AS total_products FROM dim_products GROUP BY category
