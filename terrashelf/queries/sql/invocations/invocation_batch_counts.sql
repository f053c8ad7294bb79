SELECT invocation_id, count(*) AS record_count, count(*) FILTER (outcome = 'accepted') AS accepted_count,
       count(*) FILTER (outcome IN ('no_records', 'not_yaml', 'no_product')) AS skipped_count,
       count(*) FILTER (outcome IN ('bad_json', 'no_key')) AS broken_count,
       duration_ms, duration_ms / nullif(accepted_count, 0) AS ms_per_accepted
FROM triaged_deliveries LEFT JOIN invocation_durations USING (invocation_id)
GROUP BY invocation_id, duration_ms
