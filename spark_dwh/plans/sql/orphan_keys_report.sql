-- Child rows whose non-NULL reference has no parent row in any extract.
WITH refs AS (
  SELECT 'shop_orders' AS child_table, 'client_id' AS column_name, client_id AS key_value FROM shop_orders
    WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM shop_clients WHERE client_id IS NOT NULL)
  UNION ALL SELECT 'shop_orders', 'product_id', product_id FROM shop_orders
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'stock_levels', 'product_id', product_id FROM stock_levels
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'stock_movements', 'product_id', product_id FROM stock_movements
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'stock_levels', 'warehouse_id', warehouse_id FROM stock_levels
    WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM shop_warehouses WHERE warehouse_id IS NOT NULL)
  UNION ALL SELECT 'stock_movements', 'source_warehouse_id', source_warehouse_id FROM stock_movements
    WHERE source_warehouse_id IS NOT NULL
      AND source_warehouse_id NOT IN (SELECT warehouse_id FROM shop_warehouses WHERE warehouse_id IS NOT NULL)
  UNION ALL SELECT 'stock_movements', 'destination_warehouse_id', destination_warehouse_id FROM stock_movements
    WHERE destination_warehouse_id IS NOT NULL
      AND destination_warehouse_id NOT IN (SELECT warehouse_id FROM shop_warehouses WHERE warehouse_id IS NOT NULL)
  UNION ALL SELECT 'order_activities', 'order_id', order_id FROM order_activities
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
SELECT child_table, column_name, key_value, count(*) AS n_rows FROM refs GROUP BY ALL
