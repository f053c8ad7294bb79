SELECT catalog_key,
       CASE WHEN built IS NULL THEN 'kept' WHEN stored IS NULL THEN 'created' ELSE 'replaced' END AS action,
       len(coalesce(built, stored)) AS member_count,
       if(action = 'replaced', len(stored) - shared_count, 0) AS dropped_count
FROM member_changes
WHERE run = 'recent'
