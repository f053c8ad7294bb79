SELECT regexp_extract(object_key, '(?s)^((?:.*?/)??x_[^/]*/y_[^/]*)/', 1) AS tile_folder, count(*) AS row_estimate
FROM object_inventory
WHERE tile_folder <> ''
GROUP BY tile_folder
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
