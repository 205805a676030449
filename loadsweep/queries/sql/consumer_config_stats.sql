SELECT requested_mb_per_sec, num_producers, num_groups, group_size, producer_props, consumer_props,
       num_partitions, record_size_byte, replication_factor, num_brokers, broker_type, broker_storage,
       in_cluster_encryption, broker_version, provisioned_throughput,
       num_brokers || ' ' || broker_type AS brokers,
       sum(consumed_mb) AS consumed_mb_sum, sum(consumed_mb_sec) AS consumed_mb_sec_sum,
       sum(consumed_records) AS consumed_records_sum, max(records_lag_max) AS records_lag_max_max,
       max(duration_ratio) AS duration_ratio_max, min(start_ts) AS start_ts_min, max(end_ts) AS end_ts_max,
       count(*) / nullif(num_groups * group_size, 0) AS num_tests
FROM consumer_stats NATURAL JOIN worker_params JOIN execution_clusters USING (execution_id)
GROUP BY requested_mb_per_sec, num_producers, num_groups, group_size, producer_props, consumer_props,
       num_partitions, record_size_byte, replication_factor, num_brokers, broker_type, broker_storage,
       in_cluster_encryption, broker_version, provisioned_throughput
