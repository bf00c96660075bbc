-- One alert per order row with a negative total.
SELECT order_id, total_order_amount, ingestion_date FROM orders_raw WHERE total_order_amount < 0
