-- Order ids no line refers to.
SELECT DISTINCT order_id FROM orders_raw o
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_items_raw i WHERE i.order_id = o.order_id)
