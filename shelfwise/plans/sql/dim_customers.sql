-- Every customer capture as loaded.
SELECT customer_id, customer_name, email, region, signup_date, source_system, ingestion_date
FROM customers_raw
