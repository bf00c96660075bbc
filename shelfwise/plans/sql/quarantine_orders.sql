-- Order rows held back, with the first rule they break.
SELECT order_id, ingestion_date,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN order_timestamp IS NULL THEN 'null_order_timestamp'
            ELSE 'negative_total' END AS reason
FROM orders_raw
WHERE order_id IS NULL OR order_timestamp IS NULL OR total_order_amount < 0
