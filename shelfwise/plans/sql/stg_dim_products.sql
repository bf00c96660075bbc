-- Staging view: the rows and columns that dim_products stores.
SELECT product_id, product_name, category, brand, price, cost, is_active, source_system
FROM products_raw
