SELECT num_producers, num_groups, acks, batch_size, num_partitions, brokers, metric,
       row_number() OVER (line ORDER BY requested_mb_per_sec, metric_value)::INT AS point_no,
       requested_mb_per_sec, metric_value, max(requested_mb_per_sec) OVER line AS max_requested_mb,
       concat_ws(' ', 'brokers=' || brokers, replace(metric, '_mean', '')) AS label
FROM sweep_report
WHERE metric IN ('latency_ms_p50_mean', 'latency_ms_p99_mean')
  AND (broker_type = 't3small' AND replication_factor = 3
       OR broker_type = 'm5large' AND replication_factor = 1
       OR broker_type IS NULL AND replication_factor = 3) IS NOT TRUE
WINDOW line AS (PARTITION BY num_producers, num_groups, acks, batch_size, num_partitions, brokers, metric)
