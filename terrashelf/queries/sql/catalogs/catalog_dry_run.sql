SELECT catalog_key,
       CASE WHEN built IS NULL THEN 'untouched'
            WHEN stored IS NULL THEN 'create'
            WHEN list_sort(stored) = list_sort(built) THEN 'same'
            ELSE 'change' END AS action,
       coalesce(len(built) - shared_count, 0) AS added_count,
       if(built IS NULL OR stored IS NULL, 0, len(stored) - shared_count) AS removed_count
FROM member_changes
WHERE run = 'full'
