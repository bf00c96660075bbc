-- Ids found in two or more rows of their raw table.
SELECT 'customers_raw' AS table_name, customer_id AS id, COUNT(*) AS occurrences FROM customers_raw WHERE customer_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'products_raw', product_id, COUNT(*) FROM products_raw WHERE product_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'stores_raw', store_id, COUNT(*) FROM stores_raw WHERE store_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'employees_raw', employee_id, COUNT(*) FROM employees_raw WHERE employee_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'orders_raw', order_id, COUNT(*) FROM orders_raw WHERE order_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'order_items_raw', order_item_id, COUNT(*) FROM order_items_raw WHERE order_item_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'inventory_raw', inventory_event_id, COUNT(*) FROM inventory_raw WHERE inventory_event_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
