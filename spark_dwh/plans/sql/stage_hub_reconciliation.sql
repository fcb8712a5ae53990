-- Per entity: staged rows, distinct non-NULL keys, cleansed rows and hub keys.
SELECT 'clients' AS entity, count(*) AS stage_rows, count(DISTINCT client_id) AS distinct_keys,
       count(*) AS clean_rows, count(DISTINCT client_id) AS hub_rows
FROM shop_clients
UNION ALL
SELECT 'products', count(*), count(DISTINCT product_id),
       count(*) FILTER (WHERE price >= 0 AND name IS NOT NULL AND category IS NOT NULL),
       count(DISTINCT product_id) FILTER (WHERE price >= 0 AND name IS NOT NULL AND category IS NOT NULL)
FROM shop_products
UNION ALL
SELECT 'orders', count(*), count(DISTINCT order_id),
       count(*) FILTER (WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0),
       count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0)
FROM shop_orders
UNION ALL
SELECT 'warehouses', count(*), count(DISTINCT warehouse_id),
       count(*) FILTER (WHERE warehouse_id IS NOT NULL AND capacity > 0),
       count(DISTINCT warehouse_id) FILTER (WHERE warehouse_id IS NOT NULL AND capacity > 0)
FROM shop_warehouses
