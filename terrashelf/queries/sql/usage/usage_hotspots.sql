WITH RECURSIVE busy AS (
    SELECT month, try(split_part(spatial_id, ',', 1)::INT) AS x, try(split_part(spatial_id, ',', 2)::INT) AS y,
           sum(hits)::BIGINT AS tile_hits
    FROM placed_entries
    WHERE regexp_full_match(spatial_id, '-?\d{1,4},-?\d{1,4}')
    GROUP BY month, x, y
    QUALIFY sum(hits) * count(*) OVER (PARTITION BY month) >= sum(sum(hits)) OVER (PARTITION BY month)
), reached AS (
    SELECT month, x, y, tile_hits, x AS to_x, y AS to_y, tile_hits AS to_hits FROM busy
    UNION
    SELECT reached.month, reached.x, reached.y, reached.tile_hits, busy.x, busy.y, busy.tile_hits
    FROM reached JOIN busy ON busy.month = reached.month AND abs(busy.x - to_x) <= 1 AND abs(busy.y - to_y) <= 1
)
SELECT month, x, y, tile_hits AS hits, min(to_x) AS region_x, first(to_y ORDER BY to_x, to_y) AS region_y,
       count(*) AS region_tiles, sum(to_hits)::BIGINT AS region_hits
FROM reached
GROUP BY ALL
