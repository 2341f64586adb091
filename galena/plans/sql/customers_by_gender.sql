SELECT gender, COUNT(*) AS total_customers FROM dim_customers GROUP BY gender
