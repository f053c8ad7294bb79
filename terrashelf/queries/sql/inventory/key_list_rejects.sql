SELECT list_id, line_no, text AS object_key,
       CASE WHEN starts_with(text, 's3:') THEN 'full_url'
            WHEN NOT ends_with(text, '.yaml') THEN 'not_yaml'
            WHEN rejected IS NULL THEN 'no_product'
            WHEN rejected THEN 'no_template' END AS reason
FROM listed_lines LEFT JOIN key_prefixes ON key_prefixes.object_key = text AND is_last
WHERE list_kind = 'keys' AND reason IS NOT NULL
