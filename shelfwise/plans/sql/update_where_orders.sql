-- Every order row, with total -50.00 where the order id mod 1000 is 1.
SELECT order_id, customer_id, store_id, order_timestamp, order_status, payment_method,
       shipping_city, shipping_country,
       CASE WHEN order_id % 1000 = 1 THEN CAST(-50.00 AS DECIMAL(12,2)) ELSE total_order_amount END
         AS total_order_amount,
       source_system, ingestion_date
FROM orders_raw
