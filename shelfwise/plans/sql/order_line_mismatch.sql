-- Orders whose stated total differs (NULL-safe) from the net of their lines.
WITH t AS (
  SELECT order_id, CAST(round(SUM(quantity * unit_price - discount_amount), 2) AS DECIMAL(12,2)) AS order_total
  FROM order_items_raw WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT DISTINCT o.order_id, o.total_order_amount, t.order_total
FROM orders_raw o JOIN t ON o.order_id = t.order_id
WHERE o.total_order_amount IS DISTINCT FROM t.order_total
