WITH per_product AS (
    SELECT month, spatial_id, lon, lat, product, sum(hits) AS hits, sum(bytes) AS bytes, count(DISTINCT folder) AS files
    FROM placed_entries JOIN grid_tile_centroids ON label = spatial_id
    GROUP BY ALL
)
SELECT month, spatial_id, lon, lat, sum(hits)::BIGINT AS hits, sum(bytes)::BIGINT AS bytes,
       sum(files)::BIGINT AS file_count, first(product ORDER BY hits DESC, product) AS top_product,
       sum(bytes) / nullif(sum(sum(bytes)) OVER (PARTITION BY month), 0) AS byte_share
FROM per_product
GROUP BY month, spatial_id, lon, lat
