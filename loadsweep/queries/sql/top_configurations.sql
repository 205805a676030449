SELECT requested_mb_per_sec, num_producers, num_groups, group_size, producer_props, consumer_props,
       num_partitions, record_size_byte, replication_factor, num_brokers, broker_type, broker_storage,
       in_cluster_encryption, broker_version, provisioned_throughput, brokers,
       rank() OVER (PARTITION BY brokers ORDER BY assured_mb DESC)::INT AS place, assured_mb, latency_ms_p99_mean
FROM (SELECT *, round(sent_mb_sec_min * num_producers, 6) AS assured_mb FROM producer_config_stats)
QUALIFY place <= 10
