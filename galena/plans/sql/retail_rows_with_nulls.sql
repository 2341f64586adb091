SELECT * FROM retail_lines
WHERE source_file IS NULL OR order_id IS NULL OR product IS NULL OR quantity_ordered IS NULL
   OR price_each IS NULL OR order_date IS NULL OR purchase_address IS NULL
