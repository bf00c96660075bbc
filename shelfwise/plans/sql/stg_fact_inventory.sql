-- Staging view: the rows and columns that fact_inventory stores.
SELECT inventory_event_id, product_id, store_id, CAST(inventory_date AS DATE) AS inventory_date,
       inventory_date AS inventory_timestamp, stock_level, inventory_movement, source_system
FROM inventory_raw
