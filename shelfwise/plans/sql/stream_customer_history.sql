-- A version per change of name, e-mail or region, opened at the row's load time.
WITH states AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, ingestion_date ORDER BY
        customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST,
        source_system DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM customers_raw WHERE customer_id IS NOT NULL AND ingestion_date IS NOT NULL) WHERE rn = 1
), marked AS (
  SELECT *, lag(ingestion_date) OVER w IS NULL
         OR (lag(customer_name) OVER w IS DISTINCT FROM customer_name)
         OR (lag(email) OVER w IS DISTINCT FROM email)
         OR (lag(region) OVER w IS DISTINCT FROM region) AS opens
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_date)
)
SELECT customer_id, customer_name, email, region, signup_date, source_system, ingestion_date,
       ingestion_date AS valid_from,
       lead(ingestion_date) OVER (PARTITION BY customer_id ORDER BY ingestion_date) AS valid_to
FROM marked WHERE opens
