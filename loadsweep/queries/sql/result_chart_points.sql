SELECT campaign_id, flavor, element_no, test_id, if(test_id BETWEEN 10 AND 27, (test_id - 1) // 9, 0)::INT AS consumer_groups,
       row_number() OVER (PARTITION BY campaign_id, flavor, consumer_groups ORDER BY total_mb_per_sec, element_no)::INT AS point_no,
       total_mb_per_sec, avg_latency_ms_p50, avg_latency_ms_p99, if(test_id > 0, total_mb_per_sec / test_id / 8, 0) AS efficiency
FROM flavor_results_load
