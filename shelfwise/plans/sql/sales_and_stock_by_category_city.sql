-- Monthly sales and closing stock per product category and store city.
WITH p AS (
  SELECT product_id, MAX(lower(regexp_replace(category, '^\s+|\s+$', '', 'g'))) AS category
  FROM products_raw WHERE product_id IS NOT NULL GROUP BY 1
), s AS (
  SELECT store_id, MAX(lower(regexp_replace(city, '^\s+|\s+$', '', 'g'))) AS city
  FROM stores_raw WHERE store_id IS NOT NULL GROUP BY 1
), o AS (
  SELECT order_id, MAX(CAST(order_timestamp AS DATE)) AS order_date, MAX(store_id) AS store_id
  FROM orders_raw WHERE order_id IS NOT NULL GROUP BY 1
), sold AS (
  SELECT category, city, CAST(date_trunc('month', order_date) AS DATE) AS month,
         SUM(quantity) AS units,
         SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price - discount_amount) AS net
  FROM order_items_raw i LEFT JOIN o ON o.order_id = i.order_id
  LEFT JOIN p ON p.product_id = i.product_id LEFT JOIN s ON s.store_id = o.store_id GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(date_trunc('month', inventory_date) AS DATE) AS read_month FROM inventory_raw
  WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND inventory_date IS NOT NULL
    AND stock_level IS NOT NULL
), levels AS (
  SELECT month, product_id, store_id, stock_level, row_number() OVER (
      PARTITION BY month, product_id, store_id ORDER BY inventory_date DESC,
      inventory_event_id DESC NULLS FIRST, stock_level DESC) AS rn
  FROM (SELECT DISTINCT read_month AS month FROM r) m JOIN r ON read_month <= month
), stock AS (
  SELECT category, city, month, SUM(stock_level) AS closing_stock
  FROM levels l LEFT JOIN p ON p.product_id = l.product_id LEFT JOIN s ON s.store_id = l.store_id
  WHERE rn = 1 GROUP BY 1, 2, 3
)
SELECT category, city, month, CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(SUM(net), 0) AS DECIMAL(38,2)) AS net_amount,
       CAST(SUM(closing_stock) AS BIGINT) AS closing_stock
FROM (SELECT category, city, month, units, net, NULL AS closing_stock FROM sold
      UNION ALL SELECT category, city, month, NULL, NULL, closing_stock FROM stock)
GROUP BY 1, 2, 3
