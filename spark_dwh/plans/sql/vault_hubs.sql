-- Each cleansed business key once, stamped with the first extract carrying it.
WITH first_load AS (SELECT CAST(min(d) AS TIMESTAMP) AS t FROM (SELECT extract_date AS d FROM shop_clients
       UNION ALL SELECT extract_date FROM shop_products UNION ALL SELECT extract_date FROM shop_orders))
SELECT 'clients' AS hub, client_id AS business_key, CAST(min(extract_date) AS TIMESTAMP) AS load_date, 'stage' AS record_source
FROM shop_clients WHERE client_id IS NOT NULL GROUP BY client_id
UNION ALL
SELECT 'products', product_id, CAST(min(extract_date) AS TIMESTAMP), 'stage' FROM shop_products
WHERE product_id IS NOT NULL AND price >= 0 AND name IS NOT NULL AND category IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'warehouses', warehouse_id, (SELECT t FROM first_load), 'stage' FROM shop_warehouses
WHERE warehouse_id IS NOT NULL AND capacity > 0 GROUP BY warehouse_id
UNION ALL
SELECT 'orders', order_id, CAST(min(extract_date) AS TIMESTAMP), 'stage' FROM shop_orders
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 GROUP BY order_id
