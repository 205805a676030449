SELECT campaign_id, flavor, size_factor, producers, num_partitions, replication, total_tests, max_throughput, avg_throughput,
       min_p50_latency, max_p50_latency, avg_p50_latency, avg_p99_latency,
       avg_throughput / (size_factor * 50) * 100 AS scaling_efficiency_pct, max_throughput > 0 AS charted
FROM result_summary JOIN flavor_setups USING (flavor)
