-- The child links from one published catalog to another.
SELECT catalog_key AS source, target_key AS target
FROM stored_members
WHERE rel = 'child' AND source <> target AND target IN (SELECT catalog_key FROM catalog_docs)
