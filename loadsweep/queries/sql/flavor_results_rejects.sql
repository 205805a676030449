SELECT campaign_id, file_name, element_no,
       CASE WHEN test_id IS NULL THEN 'bad_test_id'
            WHEN total_mb_per_sec IS NULL THEN 'bad_total_mb_per_sec'
            WHEN avg_latency_ms_p50 IS NULL THEN 'bad_avg_latency_ms_p50'
            WHEN avg_latency_ms_p99 IS NULL THEN 'bad_avg_latency_ms_p99' END AS problem
FROM archive_elements
WHERE problem IS NOT NULL
UNION ALL
SELECT campaign_id, file_name, NULL, 'unreadable_file' FROM archive_files WHERE tests IS NULL
