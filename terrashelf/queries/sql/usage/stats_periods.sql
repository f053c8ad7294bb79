-- Each landed file with the kind and the digits of its period.
SELECT *,
       CASE WHEN regexp_full_match(file_key, 'stats/month/\d{4}(0[1-9]|1[0-2])\.json') THEN 'month'
            WHEN regexp_full_match(file_key, 'stats/week/\d{6}\.json') THEN 'week'
            ELSE 'other' END AS period_kind,
       file_key[-11:-6] AS period,
       max(if(period_kind = 'month', period, NULL)) OVER () AS open_month,
       if(try(json_type(body)) = 'OBJECT', body, NULL) AS document
FROM usage_files
