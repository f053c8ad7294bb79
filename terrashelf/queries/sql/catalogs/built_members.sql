-- The members of the catalogs that each kind of run writes.
SELECT DISTINCT run, catalog_key, level, parent_key, rel, target_key
FROM run_keys JOIN chain_steps USING (object_key)
QUALIFY count(DISTINCT concat(level, parent_key)) OVER (PARTITION BY run, catalog_key) = 1
