SELECT message_id, first(delivery_id ORDER BY received_at, delivery_id) AS first_delivery_id,
       first(wait_ms ORDER BY received_at, delivery_id) AS wait_ms, count(*) AS delivery_count,
       max(received_at) AS last_received_at, max(receive_count) >= 5 AS exhausted
FROM decoded_deliveries
GROUP BY message_id
