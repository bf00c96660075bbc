-- Staging view: the rows and columns that dim_customers stores.
SELECT customer_id, customer_name, email, region, signup_date, source_system, ingestion_date
FROM customers_raw
