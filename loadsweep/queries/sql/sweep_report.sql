SELECT requested_mb_per_sec, num_producers, num_groups, group_size, producer_props, consumer_props,
       num_partitions, record_size_byte, replication_factor, num_brokers, broker_type, broker_storage,
       in_cluster_encryption, broker_version, provisioned_throughput, brokers, acks, batch_size, metric, metric_value
FROM charted_configs
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (
    latency_ms_p50_mean, latency_ms_p99_mean, latency_ms_p50_stdev, latency_ms_p99_stdev,
    sent_div_requested_mb_per_sec, duration_ratio_max, num_tests))
