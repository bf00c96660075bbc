-- Versions per customer with first and latest start.
WITH rows AS (
  SELECT *, CAST(CAST(ingestion_date AS DATE) + 1 AS TIMESTAMP) AS cap FROM customers_raw
  WHERE customer_id IS NOT NULL AND ingestion_date IS NOT NULL
), states AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, cap ORDER BY ingestion_date DESC NULLS LAST,
        customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST,
        source_system DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM rows WHERE cap IS NOT NULL) WHERE rn = 1
), marked AS (
  SELECT *, lag(cap) OVER w IS NULL
         OR (lag(customer_name) OVER w IS DISTINCT FROM customer_name)
         OR (lag(email) OVER w IS DISTINCT FROM email)
         OR (lag(region) OVER w IS DISTINCT FROM region) AS opens
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY cap)
), h AS (
  SELECT customer_id, customer_name, email, region, signup_date, source_system, ingestion_date,
         cap AS valid_from, lead(cap) OVER (PARTITION BY customer_id ORDER BY cap) AS valid_to
  FROM marked WHERE opens
)
SELECT customer_id, COUNT(*) AS versions, MIN(valid_from) AS first_valid_from, MAX(valid_from) AS last_valid_from FROM h GROUP BY customer_id
