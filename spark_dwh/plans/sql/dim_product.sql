-- Products numbered by first cleansed extract, then id; name and category from the latest one.
WITH cleansed AS (
  SELECT DISTINCT product_id, CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS name,
         CASE WHEN trim(category, ' ') = '' THEN 'Unknown' ELSE lower(trim(category, ' ')) END AS category,
         CAST(price AS DECIMAL(10,2)) AS price, extract_date
  FROM shop_products WHERE product_id IS NOT NULL AND price >= 0 AND name IS NOT NULL AND category IS NOT NULL)
SELECT row_number() OVER (ORDER BY first_seen, product_id) AS product_key, product_id,
       arg_max(name, extract_date) AS product_name, arg_max(category, extract_date) AS category
FROM (SELECT *, min(extract_date) OVER (PARTITION BY product_id) AS first_seen FROM cleansed)
GROUP BY product_id, first_seen
