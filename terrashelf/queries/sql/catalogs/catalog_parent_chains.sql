WITH RECURSIVE parents AS (
    SELECT catalog_key, count(link_no) > 0 AS has_link, first(target_key ORDER BY link_no) AS parent
    FROM stored_catalogs LEFT JOIN (SELECT * FROM catalog_links WHERE rel = 'parent') USING (catalog_key)
    GROUP BY catalog_key
), walks AS (
    SELECT [catalog_key] AS path, has_link, parent FROM parents
    UNION ALL
    SELECT list_append(path, catalog_key), parents.has_link, parents.parent
    FROM walks JOIN parents ON catalog_key = walks.parent
    WHERE path[-1] <> 'catalog.json' AND NOT list_contains(path, catalog_key)
)
SELECT path[1] AS catalog_key,
       CASE WHEN path[-1] = 'catalog.json' THEN 'root'
            WHEN NOT has_link THEN 'no_parent'
            WHEN list_contains(path, parent) THEN 'cycle'
            ELSE 'broken' END AS ending,
       path[-1] AS end_key, (len(path) - 1)::INT AS hops
FROM walks
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY path[1])
