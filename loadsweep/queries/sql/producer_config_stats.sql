SELECT requested_mb_per_sec, num_producers, num_groups, group_size, producer_props, consumer_props,
       num_partitions, record_size_byte, replication_factor, num_brokers, broker_type, broker_storage,
       in_cluster_encryption, broker_version, provisioned_throughput,
       num_brokers || ' ' || broker_type AS brokers,
       CASE WHEN contains(broker_type, 'm5large') THEN 0
            WHEN contains(broker_type, 'm5xlarge') THEN 1
            ELSE try_cast(regexp_extract(broker_type, 'm5(\d+)xlarge', 1) AS INT) END AS brokers_type_numeric,
       min(sent_mb_sec) AS sent_mb_sec_min,
       avg(latency_ms_avg) AS latency_ms_avg_mean, stddev_samp(latency_ms_avg) AS latency_ms_avg_stdev,
       avg(latency_ms_p50) AS latency_ms_p50_mean, stddev_samp(latency_ms_p50) AS latency_ms_p50_stdev,
       avg(latency_ms_p95) AS latency_ms_p95_mean, stddev_samp(latency_ms_p95) AS latency_ms_p95_stdev,
       avg(latency_ms_p99) AS latency_ms_p99_mean, stddev_samp(latency_ms_p99) AS latency_ms_p99_stdev,
       avg(latency_ms_p999) AS latency_ms_p999_mean, stddev_samp(latency_ms_p999) AS latency_ms_p999_stdev,
       max(latency_ms_max) AS latency_ms_max_max, stddev_samp(latency_ms_max) AS latency_ms_max_stdev,
       max(duration_ratio) AS duration_ratio_max, min(start_ts) AS start_ts_min, max(end_ts) AS end_ts_max,
       count(*) / num_producers AS num_tests,
       if(requested_mb_per_sec > 0, min(sent_mb_sec) / (requested_mb_per_sec / num_producers), NULL)
           AS sent_div_requested_mb_per_sec
FROM described_producers
GROUP BY requested_mb_per_sec, num_producers, num_groups, group_size, producer_props, consumer_props,
       num_partitions, record_size_byte, replication_factor, num_brokers, broker_type, broker_storage,
       in_cluster_encryption, broker_version, provisioned_throughput
