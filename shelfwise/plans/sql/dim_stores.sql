-- Every store row without its load time.
SELECT store_id, store_name, city, country, manager_name, opening_date, source_system
FROM stores_raw
