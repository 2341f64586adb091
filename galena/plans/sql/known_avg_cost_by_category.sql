SELECT category, (SUM(cost)::BIGINT // NULLIF(COUNT(cost), 0))::INTEGER AS avg_cost
FROM dim_products WHERE category IS NOT NULL AND category <> 'n/a' GROUP BY category
