-- Distinct orders, spend and latest order date per customer (guests as NULL).
SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS total_spend,
       MAX(CAST(order_timestamp AS DATE)) AS last_order_date
FROM orders_raw GROUP BY customer_id
