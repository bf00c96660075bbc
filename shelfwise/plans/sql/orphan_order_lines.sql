-- Lines whose order id is NULL or unknown.
SELECT order_item_id, order_id FROM order_items_raw i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM orders_raw o WHERE o.order_id = i.order_id)
