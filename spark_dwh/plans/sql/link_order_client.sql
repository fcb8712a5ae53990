-- Order-client pairs of cleansed orders whose client has a hub key, stamped with the later of
-- the pair's first extract and the client's first extract.
WITH pairs AS (SELECT order_id, client_id, min(extract_date) AS first_seen FROM shop_orders
               WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
                 AND client_id IS NOT NULL
               GROUP BY order_id, client_id),
     hub AS (SELECT client_id, min(extract_date) AS first_seen FROM shop_clients
             WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT p.order_id, p.client_id, CAST(greatest(p.first_seen, h.first_seen) AS TIMESTAMP) AS load_date,
       'stage' AS record_source
FROM pairs p JOIN hub h ON p.client_id = h.client_id
