SELECT memory_mb, count(*) AS call_count,
       if(min(size) < max(size), regr_intercept(exact_ms, size), NULL) AS overhead_ms,
       if(min(size) < max(size), regr_slope(exact_ms, size), NULL) AS ms_per_message,
       overhead_ms + 10 * ms_per_message AS full_batch_ms
FROM timed_calls
JOIN (SELECT invocation_id, count(DISTINCT delivery_id) AS size FROM queue_messages GROUP BY ALL) USING (invocation_id)
WHERE memory_mb IS NOT NULL AND exact_ms IS NOT NULL AND NOT timed_out
GROUP BY memory_mb
