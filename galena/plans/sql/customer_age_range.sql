SELECT MIN(birthdate) AS oldest_birthdate, (2025 - year(MIN(birthdate)))::INTEGER AS oldest_age,
       MAX(birthdate) AS youngest_birthdate, (2025 - year(MAX(birthdate)))::INTEGER AS youngest_age
FROM dim_customers WHERE birthdate IS NOT NULL
