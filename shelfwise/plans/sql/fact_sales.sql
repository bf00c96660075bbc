-- Every order row with the calendar date of its timestamp.
SELECT order_id, customer_id, CAST(order_timestamp AS DATE) AS order_date, order_timestamp,
       order_status, payment_method, shipping_city, store_id, shipping_country,
       total_order_amount, source_system
FROM orders_raw
