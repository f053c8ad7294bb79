SELECT list_id, line_no, text[length('s3://' || bucket || '/') + 1:] AS object_key,
       (row_number() OVER in_order - 1) // 10 AS batch_no,
       ((row_number() OVER in_order - 1) % 10)::VARCHAR AS entry_id,
       to_json({'Records': [{'s3': {'bucket': {'name': bucket}, 'object': {'key': object_key}}}]})::VARCHAR AS body
FROM listed_lines JOIN site_config ON starts_with(text, 's3://' || bucket || '/')
WHERE list_kind = 'urls' AND ends_with(text, '.yaml')
WINDOW in_order AS (PARTITION BY list_id ORDER BY line_no)
