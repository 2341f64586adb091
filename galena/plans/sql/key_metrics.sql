SELECT 'Total Sales' AS metric, SUM(sales_amount)::BIGINT AS value FROM fact_sales
UNION ALL SELECT 'Total Quantity', SUM(quantity)::BIGINT FROM fact_sales
UNION ALL SELECT 'Average Price', SUM(price)::BIGINT // NULLIF(COUNT(price), 0) FROM fact_sales
UNION ALL SELECT 'Total Orders', COUNT(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Products', COUNT(DISTINCT product_name) FROM dim_products
UNION ALL SELECT 'Total Customers', COUNT(customer_key) FROM dim_customers
