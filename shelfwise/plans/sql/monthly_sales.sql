-- Sales per calendar month over every order row; average rounded half up to 4 places.
WITH m AS (
  SELECT CAST(year(CAST(order_timestamp AS DATE)) AS INTEGER) AS year,
         CAST(month(CAST(order_timestamp AS DATE)) AS INTEGER) AS month,
         CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS total_sales,
         COUNT(DISTINCT order_id) AS total_transactions
  FROM orders_raw GROUP BY 1, 2
)
SELECT year, month, total_sales, total_transactions,
       CASE WHEN total_transactions = 0 OR total_sales IS NULL THEN NULL
            ELSE CAST(CAST(sign(total_sales) * ((abs(CAST(total_sales * 100 AS HUGEINT)) * 20000
                      + 100 * total_transactions) // (200 * total_transactions)) AS DECIMAL(30,0))
                      * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) END AS avg_sales_per_transaction
FROM m
