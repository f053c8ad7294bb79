SELECT feed_id, period AS month, folder, hits, bytes
FROM stats_periods JOIN stats_members USING (body)
WHERE period_kind = 'month' AND is_image AND is_valid
