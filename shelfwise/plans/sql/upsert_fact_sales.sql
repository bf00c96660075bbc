-- One row per order id: the latest load wins; ties go to the greatest other values.
SELECT * EXCLUDE (rn) FROM (
  SELECT order_id, customer_id, CAST(order_timestamp AS DATE) AS order_date, order_timestamp,
         order_status, payment_method, shipping_city, store_id, shipping_country,
         total_order_amount, source_system, ingestion_date,
         row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC NULLS LAST,
             customer_id DESC NULLS LAST, CAST(order_timestamp AS DATE) DESC NULLS LAST,
             order_timestamp DESC NULLS LAST, order_status DESC NULLS LAST,
             payment_method DESC NULLS LAST, shipping_city DESC NULLS LAST,
             store_id DESC NULLS LAST, shipping_country DESC NULLS LAST,
             total_order_amount DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
  FROM orders_raw WHERE order_id IS NOT NULL) WHERE rn = 1
