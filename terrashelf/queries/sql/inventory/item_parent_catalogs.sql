SELECT object_key, regexp_replace(object_key, '\.yaml$', '_STAC.json') AS item_key, product_name,
       prefix || '/catalog.json' AS parent_key,
       CASE WHEN product_name IS NULL THEN 'no_product' WHEN prefix IS NULL THEN 'no_template' ELSE 'ok' END AS status
FROM current_objects LEFT JOIN (SELECT * FROM key_prefixes WHERE is_last) USING (object_key)
WHERE ends_with(object_key, '.yaml')
