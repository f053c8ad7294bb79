SELECT catalog_key,
       CASE WHEN stored IS NULL THEN 'created'
            WHEN built IS NOT NULL THEN 'rebuilt'
            WHEN ends_with(object_key, '/catalog.json') AND contains(object_key, 'fractional-cover/scene/v4.1.0/k7')
            THEN 'deleted'
            ELSE 'kept' END AS action,
       len(stored) AS members_before, if(action = 'deleted', NULL, len(coalesce(built, stored))) AS members_after
FROM member_changes LEFT JOIN current_objects ON object_key = catalog_key
WHERE run = 'product'
