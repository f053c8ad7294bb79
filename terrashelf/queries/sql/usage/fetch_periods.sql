-- Each weekly and monthly fetch once, with its period.
SELECT DISTINCT *, fetched_at AT TIME ZONE 'UTC' AS utc_time,
       if(period_kind = 'month', strftime(utc_time, '%Y%m'), strftime(utc_time, '%G%V')) AS period
FROM stats_fetches
WHERE period_kind IN ('week', 'month')
