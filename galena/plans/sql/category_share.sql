WITH c AS (
  SELECT p.category, SUM(f.sales_amount)::BIGINT AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.category
)
SELECT category, total_sales, (SUM(total_sales) OVER ())::BIGINT AS overall_sales,
       round(total_sales::DOUBLE / (SUM(total_sales) OVER ()) * 100, 2) AS percentage_of_total
FROM c
