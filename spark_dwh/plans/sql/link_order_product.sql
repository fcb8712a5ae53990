-- Order-product pairs of cleansed orders whose product has a hub key, stamped with the later of
-- the pair's first extract and the product's first cleansed extract.
WITH pairs AS (SELECT order_id, product_id, min(extract_date) AS first_seen FROM shop_orders
               WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
               GROUP BY order_id, product_id),
     hub AS (SELECT product_id, min(extract_date) AS first_seen FROM shop_products
             WHERE product_id IS NOT NULL AND price >= 0 AND name IS NOT NULL AND category IS NOT NULL
             GROUP BY product_id)
SELECT p.order_id, p.product_id, CAST(greatest(p.first_seen, h.first_seen) AS TIMESTAMP) AS load_date,
       'stage' AS record_source
FROM pairs p JOIN hub h ON p.product_id = h.product_id
