-- Order date versions: a changed date in a later extract opens a version and closes the previous one.
WITH snaps AS (
  SELECT DISTINCT order_id, CAST(extract_date AS TIMESTAMP) AS ts, order_date FROM shop_orders
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0),
marked AS (
  SELECT *, lag(order_date) OVER (PARTITION BY order_id ORDER BY ts) AS prev,
         row_number() OVER (PARTITION BY order_id ORDER BY ts) AS rn FROM snaps),
versions AS (SELECT order_id, order_date, ts FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM order_date)
SELECT order_id, order_date, ts AS start_date,
       coalesce(lead(ts) OVER (PARTITION BY order_id ORDER BY ts), TIMESTAMP '9999-12-31 23:59:59') AS end_date,
       ts AS load_date, 'stage' AS record_source
FROM versions
