-- Stock changes between successive counts of a position that sales don't explain.
WITH orders AS (
  SELECT order_id, order_timestamp, store_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_timestamp DESC NULLS LAST, order_status DESC NULLS LAST,
        payment_method DESC NULLS LAST, shipping_city DESC NULLS LAST, store_id DESC NULLS LAST,
        shipping_country DESC NULLS LAST, total_order_amount DESC NULLS LAST,
        source_system DESC NULLS LAST) AS rn
    FROM orders_raw WHERE order_id IS NOT NULL) WHERE rn = 1
), sales AS (
  SELECT product_id, store_id, order_timestamp AS sold_at, COALESCE(quantity, 0) AS units
  FROM order_items_raw JOIN orders USING (order_id)
), counts AS (
  SELECT product_id, store_id, inventory_date AS counted_at, stock_level::BIGINT AS stock FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, store_id, inventory_date
        ORDER BY inventory_event_id DESC NULLS LAST, stock_level DESC) AS rn
    FROM inventory_raw WHERE product_id IS NOT NULL AND store_id IS NOT NULL
      AND inventory_date IS NOT NULL AND stock_level IS NOT NULL) WHERE rn = 1
), steps AS (
  SELECT *, LAG(counted_at) OVER w AS previous_at, stock - LAG(stock) OVER w AS stock_change
  FROM counts WINDOW w AS (PARTITION BY product_id, store_id ORDER BY counted_at)
)
SELECT c.product_id, c.store_id, counted_at, previous_at, stock_change,
       CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units_sold,
       CAST(stock_change + COALESCE(SUM(units), 0) AS BIGINT) AS unexplained
FROM steps c LEFT JOIN sales s ON s.product_id = c.product_id AND s.store_id = c.store_id
  AND s.sold_at > c.previous_at AND s.sold_at <= c.counted_at
WHERE previous_at IS NOT NULL GROUP BY 1, 2, 3, 4, 5
