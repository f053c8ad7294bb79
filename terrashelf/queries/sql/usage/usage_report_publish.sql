SELECT strftime(strptime(month, '%Y%m'), '%d-%B-%Y') AS date, product, spatial_id,
       coalesce(printf('%.2f', tile.lat), path_facts.lat) AS lat,
       coalesce(printf('%.2f', tile.lon), path_facts.lon) AS lon,
       max(hits)::VARCHAR AS hits, printf('%.2f', sum(bytes)::DOUBLE / 1e9) AS bytes_gb, folder
FROM usage_entries
JOIN path_facts USING (folder)
LEFT JOIN grid_tile_centroids AS tile ON label = spatial_id
WHERE month < (SELECT max(open_month) FROM stats_periods)
GROUP BY ALL
