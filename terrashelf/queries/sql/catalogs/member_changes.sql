-- Per kind of run and catalog, its stored and its built members. A list is null if there is no such catalog.
WITH stored AS (
    SELECT unnest(['full', 'recent', 'product']) AS run, catalog_key, list_distinct(list(target_key)) AS stored
    FROM stored_catalogs LEFT JOIN stored_members USING (catalog_key)
    GROUP BY catalog_key
), built AS (
    SELECT run, catalog_key, list(target_key) AS built FROM built_members GROUP BY ALL
)
SELECT *, coalesce(len(list_intersect(stored.stored, built.built)), 0) AS shared_count
FROM stored FULL JOIN built USING (run, catalog_key)
