SELECT catalog_key, level, count(DISTINCT target_key) AS child_count, count(DISTINCT object_key) AS dataset_count,
       max(received_at) AS updated_at
FROM triaged_deliveries JOIN site_config USING (bucket) JOIN chain_steps USING (object_key)
WHERE outcome = 'accepted'
GROUP BY ALL
