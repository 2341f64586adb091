SELECT customer_key, SUM(sales_amount)::BIGINT AS total_sales FROM fact_sales
GROUP BY customer_key HAVING SUM(sales_amount) >= 50000
