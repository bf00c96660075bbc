-- Orders that hold both of two products, and how much more often than by chance.
WITH m AS (
  SELECT DISTINCT order_id, product_id FROM order_items_raw
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), sold AS (SELECT product_id, COUNT(*) AS orders FROM m GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM m a JOIN m b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM m)
         / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
