-- Rows of every table and view after two deliveries: rows loaded before 2025, then all others.
WITH pairs AS (SELECT DISTINCT product_id, store_id FROM inventory_raw
), state AS (
  SELECT run, customer_id, arg_max(row(customer_name, email, region), row(loaded, customer_name IS NOT NULL,
      customer_name, email IS NOT NULL, email, region IS NOT NULL, region)) AS tracked
  FROM (SELECT *, COALESCE(ingestion_date, TIMESTAMP '2026-02-01') AS loaded FROM customers_raw) c
  JOIN (VALUES (1), (2)) r(run) ON run = 2 OR loaded < TIMESTAMP '2025-01-01'
  WHERE customer_id IS NOT NULL GROUP BY run, customer_id
), sources(stored, n) AS (
  SELECT 'customers', COUNT(*) FROM customers_raw UNION ALL SELECT 'products', COUNT(*) FROM products_raw
  UNION ALL SELECT 'stores', COUNT(*) FROM stores_raw UNION ALL SELECT 'employees', COUNT(*) FROM employees_raw
  UNION ALL SELECT 'order_items', COUNT(*) FROM order_items_raw
  UNION ALL SELECT 'orders', COUNT(*) FROM orders_raw UNION ALL SELECT 'inventory', COUNT(*) FROM inventory_raw
), named AS (
  SELECT *, CASE stored WHEN 'orders' THEN 'fact_sales' WHEN 'inventory' THEN 'fact_inventory'
                        ELSE 'dim_' || stored END AS name FROM sources
), objects AS (
  SELECT 'raw_data' AS layer, stored || '_raw' AS object_name, n AS row_count FROM named
  UNION ALL SELECT 'staging', 'stg_' || name, n FROM named
  UNION ALL SELECT 'dwh', name, n FROM named
  UNION ALL SELECT 'staging', 'stg_dim_time', 5000
  UNION ALL SELECT 'dwh', 'dim_time', 5000
  UNION ALL SELECT 'dwh', 'monthly_sales', COUNT(*) FROM (
    SELECT DISTINCT year(order_timestamp), month(order_timestamp) FROM orders_raw)
  UNION ALL SELECT 'dwh', unnest(['customers_segmentation', 'customers_rfm']), COUNT(*) FROM (
    SELECT DISTINCT customer_id FROM orders_raw)
  UNION ALL SELECT 'dwh', 'top_products_per_cat', COUNT(*) FROM (
    SELECT DISTINCT product_id, category FROM products_raw WHERE product_id IN (
      SELECT product_id FROM order_items_raw))
  UNION ALL SELECT 'dwh', 'inventory_health', COUNT(*) FROM pairs LEFT JOIN products_raw USING (product_id)
  UNION ALL SELECT 'snapshots', 'dim_customer_snapshot', COUNT(*) FROM state later
    LEFT JOIN state earlier ON earlier.run = 1 AND earlier.customer_id = later.customer_id
    WHERE later.run = 1 OR earlier.run IS NULL OR later.tracked IS DISTINCT FROM earlier.tracked
)
SELECT layer, object_name, CAST(row_count AS BIGINT) AS row_count FROM objects
