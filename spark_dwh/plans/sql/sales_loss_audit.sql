-- Distinct order lines outside the sales fact, with the first reason that applies.
WITH c AS (SELECT *, coalesce(order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0, false) AS ok
           FROM shop_orders),
conflict AS (SELECT order_id FROM c WHERE ok GROUP BY order_id, extract_date HAVING count(DISTINCT order_date) > 1),
p AS (SELECT product_id, min(extract_date) AS stored FROM shop_products
      WHERE price >= 0 AND name IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id),
e AS (SELECT extract_date AS e FROM shop_orders UNION SELECT extract_date FROM shop_products UNION SELECT extract_date FROM shop_clients),
seen AS (SELECT product_id, min(extract_date) AS first FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id),
ranked AS (SELECT e, product_id, row_number() OVER (PARTITION BY e ORDER BY product_id) AS r FROM e JOIN seen ON first <= e),
held AS (SELECT DISTINCT r.product_id FROM ranked r JOIN p ON p.product_id = r.product_id AND p.stored <= r.e
         WHERE r.r <= (SELECT max(capacity) FROM shop_warehouses WHERE warehouse_id IS NOT NULL)),
lines AS (SELECT DISTINCT order_id, client_id, product_id, order_date, quantity, ok FROM c),
why AS (SELECT *, CASE WHEN NOT ok THEN 'invalid'
          WHEN order_id IN (SELECT order_id FROM conflict) THEN 'conflicting_date'
          WHEN client_id IS NULL OR client_id NOT IN (SELECT client_id FROM shop_clients WHERE client_id IS NOT NULL) THEN 'unknown_client'
          WHEN product_id NOT IN (SELECT product_id FROM p) THEN 'unknown_product'
          WHEN product_id NOT IN (SELECT product_id FROM held) THEN 'no_warehouse' END AS reason FROM lines)
SELECT order_id, client_id, product_id, order_date, quantity, reason FROM why WHERE reason IS NOT NULL
