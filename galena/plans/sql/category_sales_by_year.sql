WITH y AS (
  SELECT year(f.order_date)::INTEGER AS order_year, p.category, SUM(f.sales_amount)::BIGINT AS yearly_category_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL AND p.category IS NOT NULL
  GROUP BY ALL
), t AS (
  SELECT y.*, (SUM(yearly_category_sales) OVER (PARTITION BY category))::BIGINT AS total_category_sales FROM y
)
SELECT order_year, category, yearly_category_sales, total_category_sales,
       (DENSE_RANK() OVER (ORDER BY total_category_sales DESC NULLS LAST))::INTEGER AS ranking
FROM t
