SELECT run_id, count(*) AS size_count,
       first(memory_mb ORDER BY price_per_million, memory_mb) AS cheapest_mb,
       first(memory_mb ORDER BY mean_ms, memory_mb) AS fastest_mb,
       min(price_per_million) AS cheapest_price,
       first(price_per_million ORDER BY mean_ms, memory_mb) AS fastest_price,
       first(mean_ms ORDER BY price_per_million, memory_mb) AS cheapest_ms,
       min(mean_ms) AS fastest_ms,
       count(*) FILTER (NOT EXISTS (
           FROM run_cost_report AS other
           WHERE other.run_id = size.run_id
             AND other.mean_ms <= size.mean_ms AND other.price_per_million <= size.price_per_million
             AND (other.mean_ms < size.mean_ms OR other.price_per_million < size.price_per_million)
       )) AS worthwhile_count
FROM run_cost_report AS size
GROUP BY run_id
