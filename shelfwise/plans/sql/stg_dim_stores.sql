-- Staging view: the rows and columns that dim_stores stores.
SELECT store_id, store_name, city, country, manager_name, opening_date, source_system
FROM stores_raw
