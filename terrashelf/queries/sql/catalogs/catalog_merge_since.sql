SELECT catalog_key, rel, target_key, if(count(*) = 2, 'both', min(side)) AS origin
FROM (
    SELECT *, 'stored' AS side FROM stored_members
    UNION ALL SELECT catalog_key, rel, target_key, 'new' FROM built_members WHERE run = 'recent'
)
GROUP BY ALL
