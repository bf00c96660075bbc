-- Orders whose total is below zero.
SELECT order_id, total_order_amount FROM orders_raw WHERE total_order_amount < 0
