-- Warehouses numbered by capacity, largest (and NULL) first, then id.
SELECT warehouse_id, capacity,
       CAST(row_number() OVER (ORDER BY capacity DESC NULLS FIRST, warehouse_id ASC NULLS LAST) AS INTEGER) AS capacity_rank
FROM shop_warehouses
