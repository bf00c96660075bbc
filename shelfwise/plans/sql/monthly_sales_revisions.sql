-- Monthly sales as known at the end of each month of loading.
WITH o AS (
  SELECT *, CAST(date_trunc('month', ingestion_date) AS DATE) AS loaded
  FROM orders_raw WHERE order_id IS NOT NULL AND ingestion_date IS NOT NULL
), known AS (
  SELECT loaded AS known_month, LAG(loaded) OVER (ORDER BY loaded) AS earlier
  FROM (SELECT DISTINCT loaded FROM o)
), current_orders AS (
  SELECT known_month, earlier, order_timestamp, total_order_amount, row_number() OVER (
      PARTITION BY known_month, order_id ORDER BY ingestion_date DESC,
      customer_id DESC NULLS LAST, order_timestamp DESC NULLS LAST, order_status DESC NULLS LAST,
      payment_method DESC NULLS LAST, shipping_city DESC NULLS LAST, store_id DESC NULLS LAST,
      shipping_country DESC NULLS LAST, total_order_amount DESC NULLS LAST,
      source_system DESC NULLS LAST) AS rn
  FROM known JOIN o ON loaded <= known_month
), sums AS (
  SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS sales_month, known_month, earlier,
         COUNT(*) AS orders, CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS total_sales
  FROM current_orders WHERE rn = 1 GROUP BY 1, 2, 3
)
SELECT s.sales_month, s.known_month, s.orders, s.total_sales,
       CAST(s.total_sales - p.total_sales AS DECIMAL(23,2)) AS change
FROM sums s LEFT JOIN sums p
  ON p.known_month = s.earlier AND p.sales_month IS NOT DISTINCT FROM s.sales_month
