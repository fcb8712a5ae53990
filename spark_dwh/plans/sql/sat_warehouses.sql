-- One version per cleansed warehouse, opened at the first extract's load time and never closed.
SELECT DISTINCT warehouse_id, CASE WHEN region IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END AS region,
       CAST(capacity AS DECIMAL(10,2)) AS capacity,
       (SELECT CAST(min(d) AS TIMESTAMP) FROM (SELECT extract_date AS d FROM shop_clients
            UNION ALL SELECT extract_date FROM shop_products UNION ALL SELECT extract_date FROM shop_orders)) AS start_date,
       TIMESTAMP '9999-12-31 23:59:59' AS end_date,
       (SELECT CAST(min(d) AS TIMESTAMP) FROM (SELECT extract_date AS d FROM shop_clients
            UNION ALL SELECT extract_date FROM shop_products UNION ALL SELECT extract_date FROM shop_orders)) AS load_date,
       'stage' AS record_source
FROM shop_warehouses WHERE warehouse_id IS NOT NULL AND capacity > 0
