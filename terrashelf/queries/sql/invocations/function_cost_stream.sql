SELECT (invoked_at AT TIME ZONE 'UTC')::DATE AS day, function_name, count(*) AS call_count,
       count(*) FILTER (timed_out) AS timeout_count, coalesce(sum(steps) * 100, 0)::BIGINT AS billed_ms,
       coalesce(sum(nanodollars), 0) / 1e9 AS cost, count(*) - count(nanodollars) AS unpriced_count
FROM timed_calls
GROUP BY ALL
