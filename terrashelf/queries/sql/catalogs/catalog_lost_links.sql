SELECT catalog_key, target_key, max(written_at) AS last_seen_at, count(DISTINCT write_id) AS version_count,
       count(object_key) > 0 AS still_exists
FROM version_links LEFT JOIN current_objects ON object_key = target_key
WHERE rel IN ('child', 'item') AND target_key IS NOT NULL
GROUP BY catalog_key, target_key
HAVING NOT bool_or(is_current)
