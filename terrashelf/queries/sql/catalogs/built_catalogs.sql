-- The catalogs of a full run, with their product's description and their parent.
SELECT catalog_key, level, folder, description,
       if(level = 'collection' AND product_suite <> '' AND contains(folder, '/'),
          split_part(folder, '/', 1) || '/catalog.json', NULL) AS suite_key,
       coalesce(parent_key, suite_key) AS above_key
FROM (
    SELECT DISTINCT catalog_key, level, parent_key, regexp_extract(catalog_key, '(?s)^(.*)/', 1) AS folder
    FROM built_members WHERE run = 'full'
) LEFT JOIN product_config ON contains(folder, prefix) OR contains(prefix, folder)
QUALIFY row_number() OVER (PARTITION BY catalog_key ORDER BY ord) = 1
