SELECT country, COUNT(*) AS total_customers FROM dim_customers GROUP BY country
