-- Lifetime plus days since the last order (as of 2026-01-01) and the value tier.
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
