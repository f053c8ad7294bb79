SELECT feed_id, file_key, period_kind,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN json_type(document, '$.Files') = 'OBJECT' THEN 'ok'
            ELSE 'no_files' END AS status,
       count(folder) AS entry_count,
       count(*) FILTER (is_image) AS image_count,
       count(*) FILTER (is_image AND NOT is_valid) AS invalid_count,
       period_kind = 'month' AND status = 'ok' AND period < open_month AS in_report
FROM stats_periods LEFT JOIN stats_members USING (body)
GROUP BY feed_id, file_key, period_kind, document, period, open_month
