SELECT origin, run_id, campaign_id, coalesce(results.flavor, local_runs.flavor) AS flavor, element_no, test_id, num_producers,
       total_mb_per_sec, avg_latency_ms_p50, avg_latency_ms_p99, max_latency_ms, consumer_total_mb_per_sec
FROM (
    SELECT 'files' AS origin, * FROM local_results
    UNION ALL BY NAME SELECT 'jobs' AS origin, * FROM job_log_results
    UNION ALL BY NAME SELECT 'archive' AS origin, * FROM flavor_results_load
) AS results
LEFT JOIN local_runs USING (run_id)
