SELECT product, month,
       row_number() OVER (PARTITION BY product, month ORDER BY sum(bytes) DESC, sum(hits) DESC, folder)::INT AS place,
       folder, sum(hits)::BIGINT AS hits, sum(bytes)::BIGINT AS bytes
FROM placed_entries
GROUP BY product, month, folder
QUALIFY place <= 10
