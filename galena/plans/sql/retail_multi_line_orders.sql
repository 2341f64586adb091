WITH l AS (
  SELECT * FROM retail_lines
  WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL
             AND order_date IS NULL AND purchase_address IS NULL)
    AND NOT coalesce(substr(order_date, 1, 2) = 'Or', false)
), c AS (
  SELECT order_id, product, TRY_CAST(trim(quantity_ordered) AS INTEGER) AS quantity_ordered,
         TRY_CAST(trim(price_each) AS DOUBLE) AS price_each,
         TRY_CAST(substr(order_date, 1, 2) AS INTEGER) AS month,
         hour(try_strptime(order_date, '%m/%d/%y %H:%M'))::INTEGER AS hour,
         trim(string_split(purchase_address, ',')[2]) || '  (' || string_split(string_split(purchase_address, ',')[3], ' ')[2] || ')' AS city,
         TRY_CAST(trim(quantity_ordered) AS INTEGER) * TRY_CAST(trim(price_each) AS DOUBLE) AS sales
  FROM l
)
SELECT order_id, COUNT(*) AS line_count, string_agg(product, ',' ORDER BY product) AS products
FROM c GROUP BY order_id HAVING COUNT(*) >= 2
