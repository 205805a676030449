SELECT campaign_id, flavor, count(*) AS total_tests,
       min(total_mb_per_sec) AS min_throughput,
       max(total_mb_per_sec) AS max_throughput,
       avg(total_mb_per_sec) AS avg_throughput,
       min(avg_latency_ms_p50) AS min_p50_latency,
       max(avg_latency_ms_p50) AS max_p50_latency,
       avg(avg_latency_ms_p50) AS avg_p50_latency,
       min(avg_latency_ms_p99) AS min_p99_latency,
       max(avg_latency_ms_p99) AS max_p99_latency,
       avg(avg_latency_ms_p99) AS avg_p99_latency
FROM flavor_results_load
GROUP BY ALL
