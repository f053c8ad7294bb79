WITH datasets AS (
    SELECT regexp_replace(object_key, '\.yaml$', '_STAC.json') AS item_key, object_key AS dataset_key,
           modified_at AS dataset_at
    FROM current_objects JOIN product_matches USING (object_key)
    WHERE by_folder IS NOT NULL AND NOT ends_with(object_key, '/.yaml')
), items AS (
    SELECT object_key AS item_key, modified_at AS item_at FROM current_objects WHERE ends_with(object_key, '_STAC.json')
)
SELECT item_key, dataset_key, dataset_at, item_at,
       CASE WHEN items.item_key IS NULL THEN 'missing'
            WHEN dataset_key IS NULL THEN 'orphan'
            WHEN item_at < dataset_at THEN 'stale'
            WHEN item_at >= dataset_at THEN 'fresh'
            ELSE 'unknown' END AS status
FROM datasets FULL JOIN items USING (item_key)
