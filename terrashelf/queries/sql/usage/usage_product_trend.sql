WITH span AS (
    SELECT min(period) AS first_month, max(period) AS open_month FROM stats_periods WHERE period_kind = 'month'
), calendar AS (
    SELECT DISTINCT product, strftime(
        unnest(range(strptime(first_month, '%Y%m'), strptime(open_month, '%Y%m'), INTERVAL 1 MONTH)), '%Y%m') AS month
    FROM placed_entries JOIN span ON placed_entries.month < open_month
), totals AS (
    SELECT product, month, coalesce(sum(hits), 0)::BIGINT AS hits, coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM calendar LEFT JOIN placed_entries USING (product, month)
    GROUP BY ALL
)
SELECT *, hits - lag(hits) OVER history AS hits_change, avg(hits) OVER (history ROWS 2 PRECEDING) AS hits_mean_3,
       (sum(bytes) OVER history)::BIGINT AS bytes_to_date
FROM totals
WINDOW history AS (PARTITION BY product ORDER BY month)
