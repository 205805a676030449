SELECT num_producers, num_groups, acks, batch_size, num_partitions, brokers, requested_mb_per_sec,
       count(*) AS configurations, min(latency_ms_p99_mean) AS p99_low, max(latency_ms_p99_mean) AS p99_high
FROM charted_configs
GROUP BY ALL
HAVING count(*) > 1
