-- Every order date that was open after some extract, numbered by the first extract carrying it,
-- then by date; each cleansed row's date is open right after its own extract.
SELECT row_number() OVER (ORDER BY first_seen, order_date) AS date_key, order_date AS date_value,
       CAST(day(order_date) AS INT) AS day, CAST(month(order_date) AS INT) AS month,
       CAST(year(order_date) AS INT) AS year
FROM (SELECT order_date, min(extract_date) AS first_seen FROM shop_orders
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
      GROUP BY order_date)
