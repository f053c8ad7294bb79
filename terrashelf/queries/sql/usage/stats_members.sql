-- The last value of each path in each distinct body, landed or fetched.
SELECT body, member.key AS folder,
       regexp_matches(folder, '\.(TIF|tif|tiff)$') AS is_image,
       regexp_matches(member.value::VARCHAR, '^\[(\d{1,15}|"\d{1,15}"),(\d{1,15}|"\d{1,15}")[,\]]') AS is_valid,
       if(is_valid, member.value ->> 0, NULL)::BIGINT AS hits,
       if(is_valid, member.value ->> 1, NULL)::BIGINT AS bytes
FROM (SELECT body FROM usage_files UNION SELECT body FROM stats_fetches),
     json_each(if(try(json_type(body, '$.Files')) = 'OBJECT', body, NULL), '$.Files') AS member
QUALIFY row_number() OVER (PARTITION BY body, member.key ORDER BY member.id DESC) = 1
