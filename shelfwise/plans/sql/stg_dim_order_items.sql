-- Staging view: the rows and columns that dim_order_items stores.
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, source_system
FROM order_items_raw
