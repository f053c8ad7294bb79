SELECT split_part(file_key, '/', 2) AS period_kind, file_key[-11:-6] AS period, product, count(*) AS entry_count,
       count(DISTINCT feed_id) AS feed_count, sum(hits)::BIGINT AS hits, sum(bytes)::BIGINT AS bytes
FROM stats_landing_stream JOIN stats_members USING (body) JOIN path_facts USING (folder)
WHERE is_image AND is_valid AND regexp_full_match(file_key, 'stats/(month/\d{4}(0[1-9]|1[0-2])|week/\d{6})\.json')
GROUP BY ALL
