SELECT to_timestamp((epoch_us(received_at) // 900000000 - quarters_back) * 900) AS window_start, product_name,
       count(*) AS delivery_count, count(*) FILTER (outcome = 'accepted') AS accepted_count,
       count(*) FILTER (receive_count > 1) AS retry_count, max(wait_ms) AS max_wait_ms
FROM triaged_deliveries, range(4) AS windows(quarters_back)
GROUP BY ALL
