SELECT campaign_id, count(*) AS flavors, first(flavor ORDER BY max_throughput DESC, size_factor) AS best_flavor,
       max(max_throughput) AS max_throughput_achieved, min(min_p50_latency) AS p50_low, max(max_p50_latency) AS p50_high,
       avg(avg_p50_latency) AS typical_p99_reported, avg(avg_p99_latency) AS typical_p99
FROM flavor_comparison
GROUP BY ALL
