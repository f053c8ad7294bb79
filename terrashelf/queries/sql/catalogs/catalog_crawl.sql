WITH RECURSIVE reached(catalog_key, depth, via_key) USING KEY (catalog_key) AS (
    SELECT catalog_key, 0, NULL::VARCHAR FROM stored_catalogs WHERE catalog_key = 'catalog.json'
    UNION ALL
    SELECT target, min(depth) + 1, min(source)
    FROM reached JOIN child_steps ON source = catalog_key
    WHERE target NOT IN (SELECT catalog_key FROM recurring.reached)
    GROUP BY target
)
SELECT catalog_key, depth, via_key, (SELECT count(*) FROM child_steps WHERE target = catalog_key) AS inbound_count
FROM stored_catalogs LEFT JOIN reached USING (catalog_key)
