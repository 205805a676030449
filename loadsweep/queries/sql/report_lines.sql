SELECT campaign_id, flavor, element_no,
       printf('Test %d: %.2f MB/s (producers), %.2f MB/s (consumers), P50 latency: %.1fms, P99 latency: %.1fms',
              test_id, total_mb_per_sec, coalesce(consumer_total_mb_per_sec, 0), avg_latency_ms_p50, avg_latency_ms_p99) AS report_line
FROM flavor_results_load
