WITH cr AS (
  SELECT c.customer_key,
         CASE WHEN 2025 - year(c.birthdate) < 20 THEN 'Under 20'
              WHEN 2025 - year(c.birthdate) < 30 THEN '20-29'
              WHEN 2025 - year(c.birthdate) < 40 THEN '30-39'
              WHEN 2025 - year(c.birthdate) < 50 THEN '40-49'
              ELSE '50 and above' END AS age_group
  FROM (SELECT DISTINCT f.customer_key AS fk, c.customer_key, c.birthdate
        FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
        WHERE f.order_date IS NOT NULL) c
  GROUP BY 1, 2
), pr AS (
  SELECT DISTINCT p.product_key, p.product_name, p.category, p.subcategory
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
), g AS (
  SELECT cr.age_group, pr.category, pr.subcategory, pr.product_name,
         SUM(f.quantity)::BIGINT AS product_quantity
  FROM cr LEFT JOIN fact_sales f ON f.customer_key = cr.customer_key
          LEFT JOIN pr ON f.product_key = pr.product_key
  GROUP BY ALL
), t AS (
  SELECT g.*,
         (SUM(product_quantity) OVER (PARTITION BY age_group, category))::BIGINT AS category_quantity,
         (SUM(product_quantity) OVER (PARTITION BY age_group, subcategory))::BIGINT AS subcategory_quantity
  FROM g
)
SELECT age_group, category, subcategory, product_name, product_quantity,
       (DENSE_RANK() OVER (PARTITION BY age_group ORDER BY product_quantity DESC NULLS LAST))::INTEGER AS rank_by_product,
       category_quantity, subcategory_quantity,
       (DENSE_RANK() OVER (PARTITION BY age_group ORDER BY category_quantity DESC NULLS LAST))::INTEGER AS rank_by_category,
       (DENSE_RANK() OVER (PARTITION BY age_group ORDER BY subcategory_quantity DESC NULLS LAST))::INTEGER AS rank_by_subcategory
FROM t
