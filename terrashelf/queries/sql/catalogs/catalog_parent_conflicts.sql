SELECT catalog_key, level, coalesce(parent_key, '') AS parent_key, count(DISTINCT object_key) AS dataset_count,
       min(object_key) AS example_key
FROM run_keys JOIN chain_steps USING (object_key)
WHERE run = 'full'
GROUP BY catalog_key, level, parent_key
QUALIFY count(*) OVER (PARTITION BY catalog_key) > 1
