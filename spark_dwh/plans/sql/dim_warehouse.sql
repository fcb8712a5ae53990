-- One member per cleansed warehouse, numbered in ascending id, with its title-cased region.
SELECT row_number() OVER (ORDER BY warehouse_id) AS warehouse_key, warehouse_id, region
FROM (SELECT DISTINCT warehouse_id, CASE WHEN region IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS region
      FROM shop_warehouses WHERE warehouse_id IS NOT NULL AND capacity > 0)
