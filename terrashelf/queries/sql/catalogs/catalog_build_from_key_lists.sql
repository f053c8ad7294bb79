SELECT catalog_key, level, parent_key, count(*) AS child_count, min(target_key) AS first_child,
       max(target_key) AS last_child
FROM built_members
WHERE run = 'lists'
GROUP BY ALL
