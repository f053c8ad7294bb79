-- A row per catalog in each key's chain.
WITH chains AS (
    SELECT object_key, template_no, prefix || '/catalog.json' AS catalog_key, if(is_last, 'item', 'mid') AS level
    FROM key_prefixes WHERE NOT rejected
    UNION ALL
    SELECT object_key, -1, regexp_extract(prefix, '(?s)^(.*)/', 1) || '/catalog.json', 'collection'
    FROM key_prefixes WHERE NOT rejected AND template_no = 0
)
SELECT object_key, catalog_key, level, lag(catalog_key) OVER chain AS parent_key,
       if(level = 'item', 'item', 'child') AS rel,
       coalesce(lead(catalog_key) OVER chain, regexp_replace(object_key, '\.yaml$', '_STAC.json')) AS target_key
FROM chains
WINDOW chain AS (PARTITION BY object_key ORDER BY template_no)
