SELECT campaign_id, regexp_replace(file_name, '-results\.json$', '') AS flavor, * EXCLUDE (campaign_id, file_name)
FROM archive_elements
WHERE COLUMNS(['test_id', 'total_mb_per_sec', 'avg_latency_ms_p50', 'avg_latency_ms_p99']) IS NOT NULL
