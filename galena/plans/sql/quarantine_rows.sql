SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 'not_null' AS rule, * FROM dim_customers
  WHERE customer_key IS NULL
UNION ALL BY NAME
SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 'unique' AS rule, * FROM dim_customers
  WHERE customer_key IN (SELECT customer_key FROM dim_customers GROUP BY customer_key HAVING COUNT(*) > 1)
UNION ALL BY NAME
SELECT 'dim_products' AS table_name, 'product_key' AS column_name, 'not_null' AS rule, * FROM dim_products
  WHERE product_key IS NULL
UNION ALL BY NAME
SELECT 'dim_products' AS table_name, 'product_key' AS column_name, 'unique' AS rule, * FROM dim_products
  WHERE product_key IN (SELECT product_key FROM dim_products GROUP BY product_key HAVING COUNT(*) > 1)
UNION ALL BY NAME
SELECT 'fact_sales' AS table_name, 'order_number' AS column_name, 'not_null' AS rule, * FROM fact_sales
  WHERE order_number IS NULL
UNION ALL BY NAME
SELECT 'fact_sales' AS table_name, 'customer_key' AS column_name, 'foreign_key' AS rule, * FROM fact_sales
  WHERE customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_key = fact_sales.customer_key)
UNION ALL BY NAME
SELECT 'fact_sales' AS table_name, 'product_key' AS column_name, 'foreign_key' AS rule, * FROM fact_sales
  WHERE product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_key = fact_sales.product_key)
UNION ALL BY NAME
SELECT 'dim_customers' AS table_name, 'customer_number' AS column_name, 'max_length' AS rule, * FROM dim_customers
  WHERE length(customer_number) > 50
UNION ALL BY NAME
SELECT 'dim_products' AS table_name, 'product_name' AS column_name, 'max_length' AS rule, * FROM dim_products
  WHERE length(product_name) > 50
