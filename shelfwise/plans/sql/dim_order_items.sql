-- Every order line without its load time.
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, source_system
FROM order_items_raw
