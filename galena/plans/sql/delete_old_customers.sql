SELECT * FROM dim_customers WHERE NOT coalesce(2025 - year(birthdate) >= 60, false)
