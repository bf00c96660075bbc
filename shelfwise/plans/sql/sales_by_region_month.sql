-- Sales per current customer region and month.
WITH c AS (
  SELECT customer_id, region FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC NULLS LAST,
        customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST,
        source_system DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM customers_raw WHERE customer_id IS NOT NULL) WHERE rn = 1
)
SELECT c.region, CAST(year(CAST(o.order_timestamp AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(o.order_timestamp AS DATE)) AS INTEGER) AS month,
       CAST(SUM(o.total_order_amount) AS DECIMAL(22,2)) AS total_sales,
       COUNT(DISTINCT o.order_id) AS total_transactions
FROM orders_raw o LEFT JOIN c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3
