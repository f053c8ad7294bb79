SELECT *, object_key IS NOT NULL AND min(record_no) OVER (PARTITION BY object_key) > 0 AS overlooked
FROM (
    SELECT delivery_id, place::INT AS record_no, message_id,
           json_extract_string(records[place + 1], '$.s3.bucket.name') AS bucket,
           json_extract_string(records[place + 1], '$.s3.object.key') AS object_key
    FROM decoded_deliveries, range(len(records)) AS places(place)
)
