-- Orders numbered by first cleansed extract, then id; order date from the latest extract.
SELECT row_number() OVER (ORDER BY first_seen, order_id) AS order_key, order_id, order_date
FROM (SELECT order_id, min(extract_date) AS first_seen, arg_max(order_date, extract_date) AS order_date
      FROM shop_orders
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
      GROUP BY order_id)
