SELECT if(depth = 0, '', array_to_string(segments[:depth], '/') || '/') AS folder, depth::INT AS depth,
       count(*) AS object_count, count(*) FILTER (ends_with(object_key, '.yaml')) AS yaml_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(modified_at) AS newest_at
FROM (SELECT *, string_split(object_key, '/') AS segments FROM current_objects), range(len(segments)) AS depths(depth)
GROUP BY ALL
