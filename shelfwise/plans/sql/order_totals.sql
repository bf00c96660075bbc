-- Net amount of each order from its lines, rounded to cents.
SELECT order_id, CAST(round(SUM(quantity * unit_price - discount_amount), 2) AS DECIMAL(12,2)) AS order_total
FROM order_items_raw GROUP BY order_id
