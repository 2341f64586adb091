WITH means AS (
  SELECT date_trunc('month', order_date)::DATE AS month, unnest(['sales_amount', 'quantity', 'price']) AS measure,
         unnest([AVG(sales_amount), AVG(quantity), AVG(price)]) AS mean
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT m.month, measure, m.mean, b.mean AS mean_before, 100 * m.mean / nullif(b.mean, 0) - 100 AS change_percent
FROM means m LEFT JOIN means b USING (measure)
WHERE b.month = m.month - INTERVAL 1 MONTH
UNION ALL
SELECT month, measure, mean, NULL, NULL FROM means m
WHERE NOT EXISTS (SELECT 1 FROM means b WHERE b.month = m.month - INTERVAL 1 MONTH)
