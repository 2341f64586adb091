WITH m AS (
  SELECT quarter(f.order_date)::INTEGER AS order_quarter, month(f.order_date)::INTEGER AS order_month,
         p.product_name, SUM(f.quantity)::BIGINT AS month_quantity
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY ALL
), w AS (
  SELECT m.*,
         (SUM(month_quantity) OVER (PARTITION BY order_quarter, product_name))::BIGINT AS product_quarter_quantity,
         (SUM(month_quantity) OVER (PARTITION BY order_month, product_name))::BIGINT AS product_month_quantity,
         (SUM(month_quantity) OVER (PARTITION BY order_quarter))::BIGINT AS quarter_quantity,
         (DENSE_RANK() OVER (PARTITION BY order_quarter ORDER BY month_quantity DESC NULLS LAST))::INTEGER AS rank_in_quarter
  FROM m
), k AS (SELECT * FROM w WHERE rank_in_quarter <= 3)
SELECT order_quarter, order_month, product_name, month_quantity, product_quarter_quantity,
       product_month_quantity, quarter_quantity, rank_in_quarter,
       (DENSE_RANK() OVER (ORDER BY quarter_quantity DESC NULLS LAST))::INTEGER AS quarter_rank
FROM k
