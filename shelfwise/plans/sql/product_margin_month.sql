-- Revenue, cost and margin per product and month, each line at the cost known at order time.
WITH orders AS (
  SELECT order_id, order_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_timestamp DESC NULLS LAST, order_status DESC NULLS LAST,
        payment_method DESC NULLS LAST, shipping_city DESC NULLS LAST, store_id DESC NULLS LAST,
        shipping_country DESC NULLS LAST, total_order_amount DESC NULLS LAST,
        source_system DESC NULLS LAST) AS rn
    FROM orders_raw WHERE order_id IS NOT NULL) WHERE rn = 1
), costs AS (
  SELECT product_id, COALESCE(ingestion_date, TIMESTAMP '1000-01-01') AS since, MAX(cost) AS cost
  FROM products_raw WHERE product_id IS NOT NULL GROUP BY 1, 2
), lines AS (
  SELECT i.*, o.order_timestamp, i.rowid AS line
  FROM (SELECT *, row_number() OVER () AS rowid FROM order_items_raw) i
  LEFT JOIN orders o ON o.order_id = i.order_id
), costed AS (
  SELECT l.*, CAST(quantity AS DECIMAL(10,0)) * unit_price - discount_amount AS net,
         CAST(quantity AS DECIMAL(10,0)) * CASE
           WHEN EXISTS (SELECT 1 FROM costs c WHERE c.product_id = l.product_id AND c.since <= l.order_timestamp)
           THEN (SELECT arg_max(row(c.cost), c.since) FROM costs c
                 WHERE c.product_id = l.product_id AND c.since <= l.order_timestamp)[1]
           ELSE (SELECT arg_min(row(c.cost), c.since) FROM costs c WHERE c.product_id = l.product_id)[1]
         END AS line_cost
  FROM lines l
), sums AS (
  SELECT product_id, CAST(year(order_timestamp) AS INTEGER) AS year,
         CAST(month(order_timestamp) AS INTEGER) AS month,
         CAST(SUM(net) FILTER (line_cost IS NOT NULL) AS DECIMAL(38,2)) AS revenue,
         CAST(SUM(line_cost) FILTER (net IS NOT NULL) AS DECIMAL(38,2)) AS cost,
         COUNT(*) FILTER (net IS NULL OR line_cost IS NULL) AS lines_left_out
  FROM costed GROUP BY 1, 2, 3
)
SELECT product_id, year, month, revenue, cost, CAST(revenue - cost AS DECIMAL(38,2)) AS margin,
       lines_left_out
FROM sums
