WITH orders AS (
  SELECT order_number, MIN(order_date) AS order_date, COALESCE(SUM(sales_amount), 0)::BIGINT AS order_sales
  FROM fact_sales GROUP BY order_number
)
SELECT *, ROW_NUMBER() OVER sequence AS order_position, (SUM(order_sales) OVER sequence)::BIGINT AS running_sales
FROM orders WINDOW sequence AS (ORDER BY order_date NULLS LAST, order_number)
