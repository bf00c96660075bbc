-- One open version per customer seen by a capture at 2023-01-01.
SELECT customer_id, customer_name, email, region, signup_date, source_system, ingestion_date,
       TIMESTAMP '2023-01-01' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC NULLS LAST,
      customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST,
      source_system DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM customers_raw
  WHERE customer_id IS NOT NULL AND ingestion_date < TIMESTAMP '2023-01-01') WHERE rn = 1
