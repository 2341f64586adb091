SELECT customer_key, first_name, last_name, birthdate FROM dim_customers
WHERE birthdate IS NOT NULL ORDER BY birthdate, customer_key LIMIT 10 OFFSET 20
