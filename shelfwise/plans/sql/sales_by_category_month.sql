-- Units, net line revenue and lines per current product category and order month.
WITH o AS (
  SELECT order_id, CAST(order_timestamp AS DATE) AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        ingestion_date DESC NULLS LAST, customer_id DESC NULLS LAST, store_id DESC NULLS LAST, order_timestamp DESC NULLS LAST, order_status DESC NULLS LAST, payment_method DESC NULLS LAST, shipping_city DESC NULLS LAST, shipping_country DESC NULLS LAST, total_order_amount DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM orders_raw WHERE order_id IS NOT NULL) WHERE rn = 1
), p AS (
  SELECT product_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        ingestion_date DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST, is_active DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM products_raw WHERE product_id IS NOT NULL) WHERE rn = 1
)
SELECT p.category, CAST(year(o.d) AS INTEGER) AS year, CAST(month(o.d) AS INTEGER) AS month,
       CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price - i.discount_amount) AS DECIMAL(38,2)) AS net_amount,
       COUNT(*) AS lines
FROM order_items_raw i LEFT JOIN o ON i.order_id = o.order_id
LEFT JOIN p ON i.product_id = p.product_id
GROUP BY 1, 2, 3
