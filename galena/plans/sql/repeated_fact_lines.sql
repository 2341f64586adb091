SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
       sales_amount, quantity, price, COUNT(*) AS copies
FROM fact_sales GROUP BY ALL HAVING COUNT(*) > 1
