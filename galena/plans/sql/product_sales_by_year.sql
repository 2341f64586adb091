WITH y AS (
  SELECT year(order_date)::INTEGER AS order_year, product_key, SUM(sales_amount)::BIGINT AS yearly_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL
), n AS (
  SELECT y.*, p.product_name FROM y LEFT JOIN dim_products p ON y.product_key = p.product_key
), t AS (
  SELECT n.*, (SUM(yearly_sales) OVER (PARTITION BY product_name))::BIGINT AS total_product_sales FROM n
)
SELECT order_year, product_key, product_name, yearly_sales, total_product_sales,
       (DENSE_RANK() OVER (ORDER BY total_product_sales DESC NULLS LAST))::INTEGER AS ranking
FROM t
