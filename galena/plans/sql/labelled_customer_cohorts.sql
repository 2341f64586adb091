SELECT DISTINCT * FROM (
  SELECT customer_key, first_name, last_name, 'male over 40' AS label FROM dim_customers
  WHERE gender = 'Male' AND 2025 - year(birthdate) > 40
  UNION ALL
  SELECT customer_key, first_name, last_name, 'female over 40' FROM dim_customers
  WHERE gender = 'Female' AND 2025 - year(birthdate) > 40
  UNION ALL
  SELECT c.customer_key, c.first_name, c.last_name, 'high spender'
  FROM dim_customers c JOIN (SELECT customer_key, SUM(sales_amount) AS s FROM fact_sales GROUP BY 1) t
    ON c.customer_key = t.customer_key
  WHERE t.s >= 10000
)
