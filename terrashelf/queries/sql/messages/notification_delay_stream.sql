WITH announcements AS (
    SELECT * FROM triaged_deliveries WHERE bucket = (SELECT bucket FROM site_config)
)
SELECT upload_id, upload.object_key, count(DISTINCT message_id) AS message_count, min(received_at) AS first_received_at,
       floor(min(epoch_us(received_at) - epoch_us(uploaded_at)) / 1000)::BIGINT AS delay_ms
FROM dataset_docs AS upload
LEFT JOIN announcements
    ON announcements.object_key = upload.object_key AND sent_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 1 HOUR
GROUP BY upload_id, upload.object_key
