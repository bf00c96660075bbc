-- Sales per current store city and month.
WITH st AS (
  SELECT store_id, city FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY
        ingestion_date DESC NULLS LAST, store_name DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, manager_name DESC NULLS LAST, opening_date DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM stores_raw WHERE store_id IS NOT NULL) WHERE rn = 1
)
SELECT st.city, CAST(year(CAST(o.order_timestamp AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(o.order_timestamp AS DATE)) AS INTEGER) AS month,
       CAST(SUM(o.total_order_amount) AS DECIMAL(22,2)) AS total_sales,
       COUNT(DISTINCT o.order_id) AS total_transactions
FROM orders_raw o LEFT JOIN st ON o.store_id = st.store_id
GROUP BY 1, 2, 3
