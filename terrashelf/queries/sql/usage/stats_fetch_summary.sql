SELECT feed_id, period_kind, period, count(*) AS attempt_count,
       count(body) FILTER (http_status = 200) AS success_count,
       max(fetched_at) FILTER (http_status = 200 AND body IS NOT NULL) AS last_success_at,
       last(http_status ORDER BY fetched_at, fetch_id) AS last_status,
       count(*) FILTER (period_kind = 'week' AND year(utc_time) <> isoyear(utc_time)) AS misfiled_count
FROM fetch_periods
GROUP BY ALL
