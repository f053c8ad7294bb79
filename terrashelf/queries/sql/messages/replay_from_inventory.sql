SELECT object_key, bucket,
       to_json({'Records': [{'s3': {'bucket': {'name': bucket}, 'object': {'key': object_key}}}]})::VARCHAR AS body,
       (row_number() OVER in_order - 1) // 10 AS batch_no,
       ((row_number() OVER in_order - 1) % 10)::VARCHAR AS entry_id,
       count(*) OVER () AS message_total
FROM run_keys, site_config
WHERE run = 'recent'
WINDOW in_order AS (ORDER BY object_key)
