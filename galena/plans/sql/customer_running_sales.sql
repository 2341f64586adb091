WITH d AS (
  SELECT customer_key, order_date, SUM(sales_amount)::BIGINT AS daily_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT customer_key, order_date, daily_sales,
       (SUM(daily_sales) OVER (PARTITION BY customer_key ORDER BY order_date))::BIGINT AS running_sales
FROM d
