WITH winners AS (
    SELECT coalesce(properties.label, properties.mgrs) AS label, ord, source, geometry.coordinates[1] AS ring,
           count(*) OVER (PARTITION BY label) AS feature_count
    FROM grid_features
    WHERE label IS NOT NULL AND len(ring) > 0 AND len(list_filter(ring, lambda p: p[1] + p[2] IS NULL)) = 0
    QUALIFY ord = max(ord) OVER (PARTITION BY label)
), edges AS (
    SELECT winners.*, list_position(ring, ring[i]) = i AS is_new,
           ring[i][1] - ring[1][1] AS x1, ring[i % len(ring) + 1][1] - ring[1][1] AS x2,
           ring[i][2] - ring[1][2] AS y1, ring[i % len(ring) + 1][2] - ring[1][2] AS y2,
           x1 * y2 - x2 * y1 AS weight
    FROM winners, generate_series(1, len(ring)) AS points(i)
)
SELECT label, ord, source, feature_count,
       ring[1][1] + if(abs(sum(weight)) > 1e-12, sum((x1 + x2) * weight) / (3 * sum(weight)),
                       avg(x1) FILTER (is_new)) AS lon,
       ring[1][2] + if(abs(sum(weight)) > 1e-12, sum((y1 + y2) * weight) / (3 * sum(weight)),
                       avg(y1) FILTER (is_new)) AS lat
FROM edges
GROUP BY label, ord, source, feature_count, ring
