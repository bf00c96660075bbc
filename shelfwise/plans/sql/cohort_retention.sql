-- Customers of each first-order month who order in each later month.
WITH o AS (
  SELECT customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS month
  FROM orders_raw WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), firsts AS (SELECT customer_id, MIN(month) AS cohort_month FROM o GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT customer_id)::DOUBLE / cohort_size AS retention
FROM o JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
