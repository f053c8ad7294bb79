WITH purged AS (
    SELECT object_key FROM current_objects
    WHERE ends_with(object_key, '/catalog.json') AND contains(object_key, 'fractional-cover/scene/v4.1.0/k9')
)
SELECT object_key, (row_number() OVER (ORDER BY object_key) - 1) // 1000 AS batch_no,
       (SELECT count(*) FROM catalog_docs WHERE catalog_key = object_key) AS removed_versions,
       (SELECT count(DISTINCT catalog_key) FROM catalog_docs
        WHERE catalog_key NOT IN (FROM purged)) AS remaining_catalogs
FROM purged
