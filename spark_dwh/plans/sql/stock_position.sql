-- Last count per product and warehouse, plus later transfers in, less later transfers out.
WITH c AS (SELECT *, coalesce(quantity_reserved, 0) AS reserved, row_number() OVER (
             PARTITION BY product_id, warehouse_id ORDER BY inventory_date DESC, quantity_on_hand, coalesce(quantity_reserved, 0) DESC) AS n
           FROM stock_levels WHERE warehouse_id IS NOT NULL AND quantity_on_hand IS NOT NULL),
m AS (SELECT DISTINCT * FROM stock_movements WHERE movement_date IS NOT NULL AND quantity_moved > 0),
p AS (SELECT c.product_id, c.warehouse_id, c.inventory_date AS counted_on, c.reserved, c.quantity_on_hand
        + coalesce((SELECT sum(quantity_moved) FROM m WHERE m.product_id = c.product_id
                    AND m.destination_warehouse_id = c.warehouse_id AND m.movement_date > c.inventory_date), 0)
        - coalesce((SELECT sum(quantity_moved) FROM m WHERE m.product_id = c.product_id
                    AND m.source_warehouse_id = c.warehouse_id AND m.movement_date > c.inventory_date), 0) AS on_hand
      FROM c WHERE n = 1)
SELECT product_id, warehouse_id, counted_on, on_hand, reserved, on_hand - reserved AS available FROM p
