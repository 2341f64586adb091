SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 'not_null' AS rule,
       COUNT(*) FILTER (WHERE customer_key IS NULL) AS violations FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'customer_key', 'unique', coalesce(SUM(n), 0)::BIGINT FROM
  (SELECT COUNT(*) AS n FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'dim_products', 'product_key', 'not_null', COUNT(*) FILTER (WHERE product_key IS NULL) FROM dim_products
UNION ALL
SELECT 'dim_products', 'product_key', 'unique', coalesce(SUM(n), 0)::BIGINT FROM
  (SELECT COUNT(*) AS n FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'fact_sales', 'order_number', 'not_null', COUNT(*) FILTER (WHERE order_number IS NULL) FROM fact_sales
UNION ALL
SELECT 'fact_sales', 'customer_key', 'foreign_key', COUNT(*) FROM fact_sales f
  WHERE f.customer_key IS NOT NULL AND f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)
UNION ALL
SELECT 'fact_sales', 'product_key', 'foreign_key', COUNT(*) FROM fact_sales f
  WHERE f.product_key IS NOT NULL AND f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)
UNION ALL
SELECT 'dim_customers', 'customer_number', 'max_length', COUNT(*) FILTER (WHERE length(customer_number) > 50) FROM dim_customers
UNION ALL
SELECT 'dim_products', 'product_name', 'max_length', COUNT(*) FILTER (WHERE length(product_name) > 50) FROM dim_products
