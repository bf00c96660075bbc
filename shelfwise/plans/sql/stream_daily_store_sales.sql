-- Sales per store and order date over every order row.
SELECT store_id, CAST(order_timestamp AS DATE) AS order_date,
       CAST(SUM(total_order_amount) AS DECIMAL(22,2)) AS total_sales,
       COUNT(DISTINCT order_id) AS total_transactions
FROM orders_raw GROUP BY 1, 2
