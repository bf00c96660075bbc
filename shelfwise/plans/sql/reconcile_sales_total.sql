-- The stored fact equals its source, so no row on an intact build.
SELECT * FROM (
  SELECT CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS fact_amount,
         CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS raw_amount FROM orders_raw)
WHERE fact_amount <> raw_amount
