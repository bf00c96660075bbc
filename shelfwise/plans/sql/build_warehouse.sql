-- Rows in each of the thirteen stored tables after a full rebuild.
SELECT 'dim_customers' AS table_name, COUNT(*) AS row_count FROM (
SELECT customer_id, customer_name, email, region, signup_date, source_system, ingestion_date
FROM customers_raw
) AS dim_customers_rows
UNION ALL
SELECT 'dim_products' AS table_name, COUNT(*) AS row_count FROM (
SELECT product_id, product_name, category, brand, price, cost, is_active, source_system
FROM products_raw
) AS dim_products_rows
UNION ALL
SELECT 'dim_stores' AS table_name, COUNT(*) AS row_count FROM (
SELECT store_id, store_name, city, country, manager_name, opening_date, source_system
FROM stores_raw
) AS dim_stores_rows
UNION ALL
SELECT 'dim_employees' AS table_name, COUNT(*) AS row_count FROM (
SELECT employee_id, employee_name, department, employment_type, hire_date, salary, store_id,
       source_system
FROM employees_raw
) AS dim_employees_rows
UNION ALL
SELECT 'dim_order_items' AS table_name, COUNT(*) AS row_count FROM (
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, source_system
FROM order_items_raw
) AS dim_order_items_rows
UNION ALL
SELECT 'fact_sales' AS table_name, COUNT(*) AS row_count FROM (
SELECT order_id, customer_id, CAST(order_timestamp AS DATE) AS order_date, order_timestamp,
       order_status, payment_method, shipping_city, store_id, shipping_country,
       total_order_amount, source_system
FROM orders_raw
) AS fact_sales_rows
UNION ALL
SELECT 'fact_inventory' AS table_name, COUNT(*) AS row_count FROM (
SELECT inventory_event_id, product_id, store_id, CAST(inventory_date AS DATE) AS inventory_date,
       inventory_date AS inventory_timestamp, stock_level, inventory_movement, source_system
FROM inventory_raw
) AS fact_inventory_rows
UNION ALL
SELECT 'dim_time' AS table_name, COUNT(*) AS row_count FROM (
SELECT d AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_of_week
FROM (SELECT CAST(DATE '2026-01-01' - CAST(i AS INTEGER) AS DATE) AS d FROM range(5000) t(i))
) AS dim_time_rows
UNION ALL
SELECT 'monthly_sales' AS table_name, COUNT(*) AS row_count FROM (
WITH m AS (
  SELECT CAST(year(CAST(order_timestamp AS DATE)) AS INTEGER) AS year,
         CAST(month(CAST(order_timestamp AS DATE)) AS INTEGER) AS month,
         CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS total_sales,
         COUNT(DISTINCT order_id) AS total_transactions
  FROM orders_raw GROUP BY 1, 2
)
SELECT year, month, total_sales, total_transactions,
       CASE WHEN total_transactions = 0 OR total_sales IS NULL THEN NULL
            ELSE CAST(CAST(sign(total_sales) * ((abs(CAST(total_sales * 100 AS HUGEINT)) * 20000
                      + 100 * total_transactions) // (200 * total_transactions)) AS DECIMAL(30,0))
                      * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END AS avg_sales_per_transaction
FROM m
) AS monthly_sales_rows
UNION ALL
SELECT 'customers_segmentation' AS table_name, COUNT(*) AS row_count FROM (
WITH l AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders,
         CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS total_spend,
         MAX(CAST(order_timestamp AS DATE)) AS last_order_date
  FROM orders_raw GROUP BY customer_id
)
SELECT customer_id, total_orders, total_spend, last_order_date,
       CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN total_spend >= 10000 THEN 'High-Value'
            WHEN total_spend BETWEEN 2500 AND 9999 THEN 'Medium-Value'
            WHEN total_spend < 2500 THEN 'Low-Value'
            ELSE 'Unknown' END AS customer_segment
FROM l
) AS customers_segmentation_rows
UNION ALL
SELECT 'customers_rfm' AS table_name, COUNT(*) AS row_count FROM (
WITH l AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders,
         CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS total_spend,
         MAX(CAST(order_timestamp AS DATE)) AS last_order_date
  FROM orders_raw GROUP BY customer_id
), s AS (
  SELECT customer_id, total_orders, total_spend, last_order_date,
         CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS days_since_last_order,
         CASE WHEN total_spend >= 10000 THEN 'High-Value'
              WHEN total_spend BETWEEN 2500 AND 9999 THEN 'Medium-Value'
              WHEN total_spend < 2500 THEN 'Low-Value'
              ELSE 'Unknown' END AS customer_segment
  FROM l
), r AS (
  SELECT s.*,
    CAST(ntile(5) OVER (ORDER BY days_since_last_order ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS recency_score,
    CAST(ntile(5) OVER (ORDER BY total_orders DESC NULLS FIRST, customer_id ASC NULLS LAST) AS INTEGER) AS frequency_score,
    CAST(ntile(5) OVER (ORDER BY total_spend DESC NULLS FIRST, customer_id ASC NULLS LAST) AS INTEGER) AS monetary_score
  FROM s
)
SELECT *, CAST((recency_score + frequency_score + monetary_score) // 3 AS INTEGER) AS rfm FROM r
) AS customers_rfm_rows
UNION ALL
SELECT 'top_products_per_cat' AS table_name, COUNT(*) AS row_count FROM (
WITH p AS (
  SELECT p.product_id, p.category, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity_sold,
         CAST(SUM(i.unit_price) AS DECIMAL(20,2)) AS total_amount
  FROM products_raw p JOIN order_items_raw i ON p.product_id = i.product_id
  GROUP BY p.product_id, p.category
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_quantity_sold DESC NULLS FIRST, product_id) AS INTEGER) AS product_rank
  FROM p
)
SELECT * FROM r
) AS top_products_per_cat_rows
UNION ALL
SELECT 'inventory_health' AS table_name, COUNT(*) AS row_count FROM (
WITH ls AS (
  SELECT product_id, store_id, stock_level AS current_stock FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, store_id
        ORDER BY CAST(inventory_date AS DATE) DESC NULLS FIRST, inventory_date DESC NULLS FIRST,
                 inventory_event_id DESC NULLS FIRST) AS rn
    FROM inventory_raw) WHERE rn = 1
), v AS (
  SELECT i.product_id, o.store_id, CAST(SUM(i.quantity) AS BIGINT) AS units_sold_90d
  FROM order_items_raw i JOIN orders_raw o ON o.order_id = i.order_id
  WHERE CAST(o.order_timestamp AS DATE) >= DATE '2026-01-01' - 90
  GROUP BY i.product_id, o.store_id
), va AS (
  SELECT *, CASE WHEN units_sold_90d IS NULL THEN NULL ELSE
         CAST(CAST(sign(units_sold_90d) * ((abs(units_sold_90d) * 20000 + 90) // 180) AS DECIMAL(30,0))
              * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END AS avg_daily_units
  FROM v
), d AS (
  SELECT ls.product_id, ls.store_id, p.product_name, p.category, ls.current_stock,
         COALESCE(va.units_sold_90d, 0) AS units_sold_90d,
         COALESCE(va.avg_daily_units, CAST(0 AS DECIMAL(38,4))) AS avg_daily_units
  FROM ls
  LEFT JOIN va ON ls.product_id = va.product_id AND ls.store_id = va.store_id
  LEFT JOIN products_raw p ON ls.product_id = p.product_id
), dos AS (
  SELECT *, CASE WHEN units_sold_90d = 0 OR current_stock IS NULL THEN NULL ELSE
         CAST(CAST(sign(current_stock) * sign(units_sold_90d)
              * ((1800 * abs(CAST(current_stock AS BIGINT)) + abs(units_sold_90d)) // (2 * abs(units_sold_90d)))
              AS DECIMAL(37,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(38,1)) END AS days_of_supply
  FROM d
), h AS (
  SELECT *, CASE WHEN units_sold_90d = 0 THEN 'Dead Stock'
                 WHEN days_of_supply IS NULL THEN 'No Recent Sales'
                 WHEN days_of_supply < 7 THEN 'Stockout Risk'
                 WHEN days_of_supply < 30 THEN 'Healthy'
                 ELSE 'Overstocked' END AS stock_status
  FROM dos
)
SELECT * FROM h
) AS inventory_health_rows
