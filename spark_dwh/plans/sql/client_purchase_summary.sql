-- Each distinct order line at the price of the latest product row staged by its date, else of the first.
WITH o AS (SELECT DISTINCT order_id, client_id, product_id, order_date, quantity FROM shop_orders
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0),
p AS (SELECT DISTINCT product_id, price, extract_date FROM shop_products
      WHERE price >= 0 AND name IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL),
v AS (SELECT o.*, coalesce(
        (SELECT arg_max(price, extract_date) FROM p WHERE p.product_id = o.product_id AND p.extract_date <= o.order_date),
        (SELECT arg_min(price, extract_date) FROM p WHERE p.product_id = o.product_id)) AS price FROM o)
SELECT client_id, count(DISTINCT order_id) AS n_orders, sum(quantity) AS units,
       CAST(sum(quantity * price) AS DECIMAL(20,2)) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM v WHERE price IS NOT NULL AND client_id IN (SELECT client_id FROM shop_clients)
GROUP BY client_id
