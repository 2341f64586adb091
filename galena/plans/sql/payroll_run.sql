WITH known AS (SELECT DISTINCT employee_id FROM staff_records WHERE record_type IN ('personal', 'hire'))
SELECT s.employee_id, occupation, salary, dept_id, k.employee_id IS NOT NULL AS has_personal_data,
       CASE WHEN salary > 45000 THEN salary * 1.05 WHEN salary < 45000 THEN salary * 1.07 END::DOUBLE AS new_salary,
       CASE WHEN dept_id = 6 THEN salary * 0.1 END::DOUBLE AS bonus
FROM staff_records s LEFT JOIN known k ON s.employee_id = k.employee_id
WHERE record_type IN ('salary', 'hire')
