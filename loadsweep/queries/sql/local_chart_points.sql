SELECT run_id, test_id, num_groups,
       row_number() OVER (PARTITION BY run_id, num_groups ORDER BY round(total_mb_per_sec, 6), test_id)::INT AS point_no,
       requested_mb_per_sec, total_mb_per_sec, avg_latency_ms_p50, avg_latency_ms_p99,
       CASE WHEN requested_mb_per_sec > 0 THEN total_mb_per_sec / requested_mb_per_sec
            WHEN requested_mb_per_sec <= 0 THEN 0 END AS efficiency
FROM local_results LEFT JOIN local_plan USING (run_id, test_id)
