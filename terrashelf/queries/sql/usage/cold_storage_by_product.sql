WITH images AS (
    SELECT product, coalesce(size_bytes, 0) AS size,
           (SELECT max(month) FROM usage_entries WHERE usage_entries.folder = object_key AND hits > 0) AS last_month
    FROM current_objects JOIN path_facts ON folder = object_key
    WHERE is_image
)
SELECT product, count(*) AS image_count, sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (coalesce(last_month, '') < '202007') AS cold_count,
       sum(if(last_month >= '202007', 0, size))::BIGINT AS cold_bytes,
       count(*) - count(last_month) AS never_count
FROM images
GROUP BY product
