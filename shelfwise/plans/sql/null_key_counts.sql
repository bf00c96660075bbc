-- NULLs per id column of the raw tables.
SELECT 'customers_raw' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls, COUNT(*) AS table_rows FROM customers_raw
UNION ALL SELECT 'products_raw', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL), COUNT(*) FROM products_raw
UNION ALL SELECT 'stores_raw', 'store_id', COUNT(*) FILTER (WHERE store_id IS NULL), COUNT(*) FROM stores_raw
UNION ALL SELECT 'employees_raw', 'employee_id', COUNT(*) FILTER (WHERE employee_id IS NULL), COUNT(*) FROM employees_raw
UNION ALL SELECT 'employees_raw', 'store_id', COUNT(*) FILTER (WHERE store_id IS NULL), COUNT(*) FROM employees_raw
UNION ALL SELECT 'orders_raw', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL), COUNT(*) FROM orders_raw
UNION ALL SELECT 'orders_raw', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(*) FROM orders_raw
UNION ALL SELECT 'orders_raw', 'store_id', COUNT(*) FILTER (WHERE store_id IS NULL), COUNT(*) FROM orders_raw
UNION ALL SELECT 'order_items_raw', 'order_item_id', COUNT(*) FILTER (WHERE order_item_id IS NULL), COUNT(*) FROM order_items_raw
UNION ALL SELECT 'order_items_raw', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL), COUNT(*) FROM order_items_raw
UNION ALL SELECT 'order_items_raw', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL), COUNT(*) FROM order_items_raw
UNION ALL SELECT 'inventory_raw', 'inventory_event_id', COUNT(*) FILTER (WHERE inventory_event_id IS NULL), COUNT(*) FROM inventory_raw
UNION ALL SELECT 'inventory_raw', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL), COUNT(*) FROM inventory_raw
UNION ALL SELECT 'inventory_raw', 'store_id', COUNT(*) FILTER (WHERE store_id IS NULL), COUNT(*) FROM inventory_raw
