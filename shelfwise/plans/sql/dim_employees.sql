-- Every employee row without its load time.
SELECT employee_id, employee_name, department, employment_type, hire_date, salary, store_id,
       source_system
FROM employees_raw
