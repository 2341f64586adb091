WITH y AS (
  SELECT year(f.order_date)::INTEGER AS order_year, p.product_name,
         SUM(f.sales_amount)::BIGINT AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY ALL
), w AS (
  SELECT *, (SUM(current_sales) OVER (PARTITION BY product_name))::BIGINT
              // NULLIF(COUNT(current_sales) OVER (PARTITION BY product_name), 0) AS avg_sales,
         LAG(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
  FROM y
)
SELECT order_year, product_name, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg'
            WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       py_sales, current_sales - py_sales AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase'
            WHEN current_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM w
