-- Each call once, with its decoded log, its duration and its cost in nanodollars.
SELECT *,
       if(regexp_full_match(log_result, '[A-Za-z0-9+/]*={0,2}'), try(decode(from_base64(log_result))), NULL) AS log,
       list_filter(string_split(log, E'\n'), lambda line: starts_with(line, 'REPORT'))[1] AS report,
       list_filter(string_split(report, E'\t'), lambda cell: starts_with(cell, 'Duration'))[1] AS duration_cell,
       try_cast(regexp_extract(split_part(duration_cell, ' ', 2), '^\d+(\.\d+)?$') AS DECIMAL(18, 6)) AS exact_ms,
       coalesce(contains(log, 'Task timed out'), false) AS timed_out,
       MAP {
           128: 208, 256: 417, 512: 834, 1024: 1667, 1536: 2501, 2048: 3334, 2560: 4168, 3008: 4897
       }[memory_mb] AS price,
       ceil(exact_ms / 100) AS steps,
       steps * price AS nanodollars
FROM (SELECT DISTINCT * FROM function_logs)
