-- The ten best-selling products per category.
WITH p AS (
  SELECT p.product_id, p.category, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity_sold,
         CAST(SUM(i.unit_price) AS DECIMAL(20,2)) AS total_amount
  FROM products_raw p JOIN order_items_raw i ON p.product_id = i.product_id
  GROUP BY p.product_id, p.category
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_quantity_sold DESC NULLS FIRST, product_id) AS INTEGER) AS product_rank
  FROM p
)
SELECT * FROM r WHERE product_rank <= 10
