SELECT SUM(sales_amount)::BIGINT AS total_sales,
       SUM(quantity)::BIGINT AS total_quantity,
       SUM(price)::BIGINT // NULLIF(COUNT(price), 0) AS avg_price,
       COUNT(*) AS order_lines,
       COUNT(DISTINCT order_number) AS total_orders,
       (SELECT COUNT(product_key) FROM dim_products) AS total_products,
       (SELECT COUNT(customer_key) FROM dim_customers) AS total_customers,
       COUNT(DISTINCT customer_key) AS ordering_customers
FROM fact_sales
