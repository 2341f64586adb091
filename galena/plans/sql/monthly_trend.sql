SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       SUM(sales_amount)::BIGINT AS total_sales, COUNT(DISTINCT customer_key) AS total_customers,
       SUM(quantity)::BIGINT AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL
