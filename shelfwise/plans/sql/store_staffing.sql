-- Headcount and payroll per store of current employee rows, with current store name and city.
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY
        ingestion_date DESC NULLS LAST, employee_name DESC NULLS LAST, department DESC NULLS LAST, employment_type DESC NULLS LAST, hire_date DESC NULLS LAST, salary DESC NULLS LAST, store_id DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM employees_raw WHERE employee_id IS NOT NULL) WHERE rn = 1
), st AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY
        ingestion_date DESC NULLS LAST, store_name DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, manager_name DESC NULLS LAST, opening_date DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM stores_raw WHERE store_id IS NOT NULL) WHERE rn = 1
), g AS (
  SELECT store_id, COUNT(*) AS headcount, CAST(SUM(salary) AS DECIMAL(22,2)) AS payroll
  FROM e GROUP BY store_id
)
SELECT g.store_id, st.store_name, st.city, g.headcount, g.payroll
FROM g LEFT JOIN st ON g.store_id = st.store_id
