SELECT * FROM fact_sales WHERE customer_key NOT IN (
  SELECT customer_key FROM dim_customers WHERE 2025 - year(birthdate) >= 60)
