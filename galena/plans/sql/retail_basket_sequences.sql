WITH baskets AS (
  SELECT order_id, string_agg(product, ',' ORDER BY source_file, line_number) AS basket
  FROM retail_file_lines
  WHERE order_id IS NOT NULL AND product IS NOT NULL AND NOT COALESCE(starts_with(order_date, 'Or'), FALSE)
  GROUP BY order_id HAVING COUNT(*) > 1
)
SELECT basket, COUNT(*) AS orders FROM baskets GROUP BY basket
