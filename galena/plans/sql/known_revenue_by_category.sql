SELECT p.category, SUM(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE p.category IS NOT NULL AND p.category <> 'n/a'
GROUP BY p.category
