SELECT coalesce(product, '(all)') AS product, coalesce(month, '(all)') AS month,
       sum(hits)::BIGINT AS hits, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT folder) AS file_count, count(DISTINCT feed_id) AS feed_count
FROM placed_entries
GROUP BY CUBE (product, month)
HAVING count(*) > 0
