WITH RECURSIVE beneath AS (
    SELECT catalog_key AS top, catalog_key FROM stored_catalogs
    UNION
    SELECT top, target FROM beneath JOIN child_steps ON source = catalog_key
)
SELECT top AS catalog_key, count(DISTINCT catalog_key) - 1 AS descendant_count,
       count(target_key) FILTER (catalog_key = top) AS own_items, count(DISTINCT target_key) AS total_items
FROM beneath LEFT JOIN (SELECT * FROM stored_members WHERE rel = 'item') USING (catalog_key)
GROUP BY top
