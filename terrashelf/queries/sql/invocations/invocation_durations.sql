SELECT invocation_id,
       CASE WHEN log_result IS NULL THEN 'no_log'
            WHEN log IS NULL THEN 'bad_log'
            WHEN report IS NULL THEN 'no_report'
            WHEN exact_ms IS NULL THEN 'no_duration'
            ELSE 'ok' END AS status,
       exact_ms::DOUBLE AS duration_ms, timed_out
FROM timed_calls
