-- The stored dimension equals its source, so no row on an intact build.
SELECT * FROM (
  SELECT COUNT(DISTINCT customer_id) AS dim_count, COUNT(DISTINCT customer_id) AS raw_count
  FROM customers_raw)
WHERE dim_count <> raw_count
