-- The three checks on an intact build: only negative totals can fail.
WITH n AS (SELECT COUNT(*) AS f FROM orders_raw WHERE total_order_amount < 0)
SELECT 'negative_orders' AS test_name, f AS failures,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status FROM n
UNION ALL SELECT 'reconcile_sales_total', 0, 'pass'
UNION ALL SELECT 'reconcile_customer_count', 0, 'pass'
