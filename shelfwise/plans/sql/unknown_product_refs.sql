-- Product ids used by lines or readings that the catalogue lacks, with row counts.
SELECT 'order_items_raw' AS table_name, product_id, COUNT(*) AS row_count FROM order_items_raw i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_raw p WHERE p.product_id = i.product_id)
GROUP BY product_id
UNION ALL
SELECT 'inventory_raw', product_id, COUNT(*) FROM inventory_raw v
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_raw p WHERE p.product_id = v.product_id)
GROUP BY product_id
