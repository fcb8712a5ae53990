-- One count per (table, NULL required column, first-column value).
WITH m AS (
  SELECT 'shop_clients' AS source, c AS column_name, client_id AS key_value FROM (
    SELECT client_id, unnest(list_filter([CASE WHEN client_id IS NULL THEN 'client_id' END,
      CASE WHEN name IS NULL THEN 'name' END, CASE WHEN email IS NULL THEN 'email' END,
      CASE WHEN phone IS NULL THEN 'phone' END], lambda x: x IS NOT NULL)) AS c FROM shop_clients)
  UNION ALL
  SELECT 'shop_products', c, product_id FROM (
    SELECT product_id, unnest(list_filter([CASE WHEN product_id IS NULL THEN 'product_id' END,
      CASE WHEN name IS NULL THEN 'name' END, CASE WHEN category IS NULL THEN 'category' END,
      CASE WHEN price IS NULL THEN 'price' END, CASE WHEN extract_date IS NULL THEN 'extract_date' END],
      lambda x: x IS NOT NULL)) AS c FROM shop_products)
  UNION ALL
  SELECT 'shop_warehouses', c, warehouse_id FROM (
    SELECT warehouse_id, unnest(list_filter([CASE WHEN warehouse_id IS NULL THEN 'warehouse_id' END,
      CASE WHEN region IS NULL THEN 'region' END, CASE WHEN capacity IS NULL THEN 'capacity' END],
      lambda x: x IS NOT NULL)) AS c FROM shop_warehouses)
  UNION ALL
  SELECT 'shop_orders', c, order_id FROM (
    SELECT order_id, unnest(list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END,
      CASE WHEN client_id IS NULL THEN 'client_id' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
      CASE WHEN order_date IS NULL THEN 'order_date' END, CASE WHEN quantity IS NULL THEN 'quantity' END,
      CASE WHEN extract_date IS NULL THEN 'extract_date' END], lambda x: x IS NOT NULL)) AS c FROM shop_orders))
SELECT source, column_name, key_value, count(*) AS n_rows FROM m GROUP BY ALL
