WITH y AS (
  SELECT date_trunc('year', order_date)::DATE AS order_date, SUM(sales_amount)::BIGINT AS total_sales,
         SUM(price)::BIGINT // NULLIF(COUNT(price), 0) AS avg_price
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, total_sales,
       (SUM(total_sales) OVER (ORDER BY order_date))::BIGINT AS running_total_sales,
       (SUM(avg_price) OVER (ORDER BY order_date))::BIGINT
         // COUNT(*) OVER (ORDER BY order_date) AS moving_average_price
FROM y
