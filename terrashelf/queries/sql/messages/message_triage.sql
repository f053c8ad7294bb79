SELECT delivery_id,
       if(first_key IS NULL, NULL, first_bucket) AS bucket,
       if(first_bucket IS NULL, NULL, first_key) AS object_key,
       CASE WHEN document IS NULL THEN 'bad_json'
            WHEN len(records) = 0 THEN 'no_records'
            WHEN first_bucket IS NULL OR first_key IS NULL THEN 'no_key'
            WHEN NOT regexp_matches(first_key, '[^/]\.yaml$') THEN 'not_yaml'
            WHEN EXISTS (FROM product_config WHERE contains(folder, prefix) AND folder <> prefix) THEN 'accepted'
            ELSE 'no_product' END AS outcome
FROM (SELECT *, regexp_extract(first_key, '(?s)^(.*)/', 1) AS folder FROM decoded_deliveries)
