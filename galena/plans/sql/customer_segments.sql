WITH s AS (
  SELECT c.customer_key, SUM(f.sales_amount) AS total_spending,
         12 * (year(MAX(f.order_date)) - year(MIN(f.order_date)))
           + month(MAX(f.order_date)) - month(MIN(f.order_date)) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY c.customer_key
)
SELECT CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END
         AS customer_segment,
       COUNT(customer_key) AS total_customers
FROM s GROUP BY 1
