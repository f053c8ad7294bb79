SELECT run_id, memory_mb, memory_mb || 'MB' AS memory_size, count(*) AS call_count,
       sum((exact_ms::DECIMAL(30, 6) * 1000000)::BIGINT) / (count(*) * 1000000) AS mean_ms,
       ceil(mean_ms / 100) * price / 1000 AS price_per_million
FROM timed_calls
WHERE run_id IS NOT NULL AND nanodollars IS NOT NULL
GROUP BY run_id, memory_mb, price
