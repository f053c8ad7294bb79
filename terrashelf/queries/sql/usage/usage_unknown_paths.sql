WITH paths AS (
    SELECT folder, sum(hits)::BIGINT AS hits, sum(bytes)::BIGINT AS bytes, max(month) AS last_month
    FROM usage_entries ANTI JOIN current_objects ON object_key = folder
    GROUP BY folder
)
SELECT paths.*, object_key AS stored_key
FROM paths JOIN path_facts USING (folder) LEFT JOIN current_objects ON object_key = array_to_string(segments, '/')
