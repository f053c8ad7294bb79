-- The dataset keys of each kind of catalog run.
WITH configured AS (
    SELECT object_key, modified_at
    FROM current_objects SEMI JOIN product_config ON starts_with(object_key, prefix)
    WHERE ends_with(object_key, '.yaml')
)
SELECT 'full' AS run, object_key FROM configured
UNION SELECT 'recent', object_key FROM configured WHERE modified_at > TIMESTAMPTZ '2020-10-01 00:00:00Z'
UNION SELECT 'product', object_key FROM configured WHERE starts_with(object_key, 'fractional-cover/scene/v4.1.0/k7')
UNION SELECT 'lists', text FROM listed_lines ANTI JOIN key_list_rejects USING (list_id, line_no)
WHERE list_kind = 'keys'
