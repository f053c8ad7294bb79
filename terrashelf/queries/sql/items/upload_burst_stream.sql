WITH uploads AS (
    SELECT upload_id, object_key, uploaded_at, arg_min(name, ord) AS product_name
    FROM dataset_docs JOIN product_config ON contains(object_key, prefix)
    GROUP BY ALL
), gaps AS (
    SELECT *, epoch_us(uploaded_at) - lag(epoch_us(uploaded_at)) OVER in_time AS gap
    FROM uploads
    WINDOW in_time AS (PARTITION BY product_name ORDER BY uploaded_at)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY product_name ORDER BY uploaded_at) AS burst_no
    FROM gaps
)
SELECT product_name, min(uploaded_at) AS first_at, max(uploaded_at) AS last_at, count(*) AS upload_count,
       count(DISTINCT object_key) AS key_count
FROM numbered
GROUP BY product_name, burst_no
