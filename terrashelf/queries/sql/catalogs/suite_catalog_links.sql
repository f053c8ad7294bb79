WITH needed AS (
    SELECT unnest([coalesce(suite_key, 'catalog.json'), 'catalog.json']) AS holder,
           unnest([catalog_key, suite_key]) AS child_key
    FROM built_catalogs WHERE level = 'collection'
)
SELECT holder AS catalog_key, child_key, count(*) AS collection_count, count(target_key) > 0 AS published
FROM needed LEFT JOIN stored_members ON catalog_key = holder AND target_key = child_key AND rel = 'child'
WHERE child_key IS NOT NULL
GROUP BY holder, child_key
