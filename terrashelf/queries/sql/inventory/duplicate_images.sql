SELECT etag, size_bytes, count(*) AS object_count, min(object_key) AS first_key,
       size_bytes * (count(*) - 1) AS spare_bytes, count(DISTINCT product_name) AS product_count
FROM current_objects LEFT JOIN key_products USING (object_key)
WHERE is_image AND etag IS NOT NULL AND size_bytes > 0
GROUP BY etag, size_bytes
HAVING count(*) > 1
