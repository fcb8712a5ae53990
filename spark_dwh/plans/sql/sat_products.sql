-- Product versions: a product's first cleansed extract opens one, and each cleansed extract whose
-- values differ from the previous cleansed extract's opens the next and closes the one before.
WITH cleansed AS (
  SELECT DISTINCT product_id, CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS name,
         CASE WHEN trim(category, ' ') = '' THEN 'Unknown' ELSE lower(trim(category, ' ')) END AS category,
         CAST(price AS DECIMAL(10,2)) AS price, extract_date
  FROM shop_products WHERE product_id IS NOT NULL AND price >= 0 AND name IS NOT NULL AND category IS NOT NULL),
versions AS (
  SELECT product_id, name, category, price, CAST(extract_date AS TIMESTAMP) AS start_date
  FROM (SELECT *, lag((name, category, price)) OVER (PARTITION BY product_id ORDER BY extract_date) AS prev,
               row_number() OVER (PARTITION BY product_id ORDER BY extract_date) AS n
        FROM cleansed)
  WHERE n = 1 OR (name, category, price) IS DISTINCT FROM prev)
SELECT product_id, name, category, price, start_date,
       coalesce(lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date),
                TIMESTAMP '9999-12-31 23:59:59') AS end_date,
       start_date AS load_date, 'stage' AS record_source
FROM versions
