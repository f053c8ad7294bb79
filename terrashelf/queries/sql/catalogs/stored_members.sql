-- The distinct child and item links of the current documents.
SELECT DISTINCT catalog_key, rel, target_key
FROM catalog_links
WHERE rel IN ('child', 'item') AND target_key IS NOT NULL
