SELECT *
FROM (
    SELECT feed_id, file_key, landed_at, NULL::BIGINT AS fetch_id, body FROM usage_files
    UNION ALL
    SELECT feed_id, 'stats/' || period_kind || '/' || period || '.json', fetched_at, fetch_id, body
    FROM fetch_periods
    WHERE http_status = 200 AND body IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY feed_id, file_key ORDER BY landed_at DESC, fetch_id DESC NULLS LAST) = 1
