-- Rows appended per raw table: the whole landed batch.
SELECT 'customers_raw' AS table_name, COUNT(*) AS rows_loaded FROM customers_raw
UNION ALL SELECT 'products_raw', COUNT(*) FROM products_raw
UNION ALL SELECT 'stores_raw', COUNT(*) FROM stores_raw
UNION ALL SELECT 'employees_raw', COUNT(*) FROM employees_raw
UNION ALL SELECT 'order_items_raw', COUNT(*) FROM order_items_raw
UNION ALL SELECT 'orders_raw', COUNT(*) FROM orders_raw
UNION ALL SELECT 'inventory_raw', COUNT(*) FROM inventory_raw
