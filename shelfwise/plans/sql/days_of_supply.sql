-- Stock, recent sales and days of supply per position with readings.
WITH ls AS (
  SELECT product_id, store_id, stock_level AS current_stock FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, store_id
        ORDER BY CAST(inventory_date AS DATE) DESC NULLS FIRST, inventory_date DESC NULLS FIRST,
                 inventory_event_id DESC NULLS FIRST) AS rn
    FROM inventory_raw) WHERE rn = 1
), v AS (
  SELECT i.product_id, o.store_id, CAST(SUM(i.quantity) AS BIGINT) AS units_sold_90d
  FROM order_items_raw i JOIN orders_raw o ON o.order_id = i.order_id
  WHERE CAST(o.order_timestamp AS DATE) >= DATE '2026-01-01' - 90
  GROUP BY i.product_id, o.store_id
), va AS (
  SELECT *, CASE WHEN units_sold_90d IS NULL THEN NULL ELSE
         CAST(CAST(sign(units_sold_90d) * ((abs(units_sold_90d) * 20000 + 90) // 180) AS DECIMAL(30,0))
              * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END AS avg_daily_units
  FROM v
), d AS (
  SELECT ls.product_id, ls.store_id, p.product_name, p.category, ls.current_stock,
         COALESCE(va.units_sold_90d, 0) AS units_sold_90d,
         COALESCE(va.avg_daily_units, CAST(0 AS DECIMAL(38,4))) AS avg_daily_units
  FROM ls
  LEFT JOIN va ON ls.product_id = va.product_id AND ls.store_id = va.store_id
  LEFT JOIN products_raw p ON ls.product_id = p.product_id
), dos AS (
  SELECT *, CASE WHEN units_sold_90d = 0 OR current_stock IS NULL THEN NULL ELSE
         CAST(CAST(sign(current_stock) * sign(units_sold_90d)
              * ((1800 * abs(CAST(current_stock AS BIGINT)) + abs(units_sold_90d)) // (2 * abs(units_sold_90d)))
              AS DECIMAL(37,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(38,1)) END AS days_of_supply
  FROM d
), h AS (
  SELECT *, CASE WHEN units_sold_90d = 0 THEN 'Dead Stock'
                 WHEN days_of_supply IS NULL THEN 'No Recent Sales'
                 WHEN days_of_supply < 7 THEN 'Stockout Risk'
                 WHEN days_of_supply < 30 THEN 'Healthy'
                 ELSE 'Overstocked' END AS stock_status
  FROM dos
)
SELECT * FROM dos
