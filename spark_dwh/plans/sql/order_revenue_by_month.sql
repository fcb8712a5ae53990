-- Revenue per month of the order's latest date and category of the product's latest price.
WITH o AS (SELECT DISTINCT order_id, client_id, product_id, order_date, quantity FROM shop_orders
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0),
od AS (SELECT order_id, arg_max(order_date, extract_date) AS open_date FROM (
         SELECT DISTINCT order_id, order_date, extract_date FROM shop_orders
         WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0)
       GROUP BY order_id),
p AS (SELECT product_id, arg_max(price, extract_date) AS price,
             arg_max(CASE WHEN trim(category, ' ') = '' THEN 'Unknown' ELSE lower(trim(category, ' ')) END,
                     extract_date) AS category
      FROM (SELECT DISTINCT product_id, price, category, extract_date FROM shop_products
            WHERE price >= 0 AND name IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL)
      GROUP BY product_id)
SELECT date_trunc('month', od.open_date)::DATE AS month, p.category, count(DISTINCT o.order_id) AS n_orders,
       sum(o.quantity) AS units, CAST(sum(o.quantity * p.price) AS DECIMAL(20,2)) AS revenue
FROM o JOIN od USING (order_id) JOIN p USING (product_id)
GROUP BY ALL
