SELECT product_name, strftime(received_at AT TIME ZONE 'UTC', '%Y%m') AS month, count(*) AS delivery_count,
       count(*) - count(share) AS unpriced_count, coalesce(sum(share), 0) / 1e9 AS cost,
       coalesce(sum(share) FILTER (receive_count > 1), 0) / 1e9 AS retry_cost
FROM (
    SELECT product_name, received_at, receive_count, nanodollars / count(*) OVER (PARTITION BY invocation_id) AS share
    FROM triaged_deliveries LEFT JOIN timed_calls USING (invocation_id)
)
GROUP BY ALL
