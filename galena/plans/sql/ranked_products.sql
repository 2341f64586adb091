SELECT * FROM (
  SELECT p.product_name, SUM(f.sales_amount)::BIGINT AS total_revenue,
         (RANK() OVER (ORDER BY SUM(f.sales_amount) DESC NULLS LAST))::INTEGER AS rank_products
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_name
) WHERE rank_products <= 5
