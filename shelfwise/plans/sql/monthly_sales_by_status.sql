-- Monthly sales per order status, trimmed and lower-cased.
SELECT CAST(year(CAST(order_timestamp AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(order_timestamp AS DATE)) AS INTEGER) AS month,
       lower(trim(order_status)) AS status,
       CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS total_sales,
       COUNT(DISTINCT order_id) AS total_transactions
FROM orders_raw GROUP BY 1, 2, 3
