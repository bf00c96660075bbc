-- Every product row without its load time.
SELECT product_id, product_name, category, brand, price, cost, is_active, source_system
FROM products_raw
