-- Staging view: the rows and columns that fact_sales stores.
SELECT order_id, customer_id, CAST(order_timestamp AS DATE) AS order_date, order_timestamp,
       order_status, payment_method, shipping_city, store_id, shipping_country,
       total_order_amount, source_system
FROM orders_raw
