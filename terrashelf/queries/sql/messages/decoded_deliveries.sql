-- Each delivery once, with its records and the object that the first one names.
SELECT *, if(try(json_type(body)) = 'OBJECT', body, NULL) AS document,
       json_extract(document, '$.Records[*]') AS records,
       json_extract_string(records[1], '$.s3.bucket.name') AS first_bucket,
       json_extract_string(records[1], '$.s3.object.key') AS first_key,
       floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000)::BIGINT AS wait_ms
FROM (SELECT DISTINCT * FROM queue_messages)
