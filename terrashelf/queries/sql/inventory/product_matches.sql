SELECT object_key,
       min_by(name, ord) FILTER (starts_with(object_key, prefix)) AS by_start,
       min_by(name, ord) FILTER (contains(folder, prefix) AND folder <> prefix) AS by_folder,
       min_by(name, ord) FILTER (contains(object_key, prefix)) AS by_content,
       min_by(name, ord) AS by_either,
       first(name ORDER BY length(prefix) DESC, ord) FILTER (contains(object_key, prefix)) AS by_longest,
       [by_start, by_folder, by_content, by_longest] IS NOT DISTINCT FROM repeat([by_either], 4) AS agree
FROM (SELECT object_key, regexp_extract(object_key, '(?s)^(.*)/', 1) AS folder FROM current_objects)
LEFT JOIN product_config ON contains(object_key, prefix) OR contains(prefix, object_key)
WHERE ends_with(object_key, '.yaml')
GROUP BY object_key
