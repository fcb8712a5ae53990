-- Key values occurring in more than one row of a staging table; NULL is one group.
SELECT source, key_value, count(*) AS n_rows FROM (
  SELECT 'shop_clients' AS source, client_id AS key_value FROM shop_clients
  UNION ALL SELECT 'shop_products', product_id FROM shop_products
  UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
  UNION ALL SELECT 'shop_warehouses', warehouse_id FROM shop_warehouses)
GROUP BY source, key_value HAVING count(*) > 1
