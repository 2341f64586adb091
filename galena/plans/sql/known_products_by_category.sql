SELECT category, COUNT(*) AS total_products FROM dim_products
WHERE category IS NOT NULL AND category <> 'n/a' GROUP BY category
