-- Sets every sustained configuration against each of its rivals.
WITH sustained AS (
    SELECT *, requested_mb_per_sec AS load, round(latency_ms_p99_mean, 6) AS latency,
           [brokers, replication_factor::VARCHAR, num_groups::VARCHAR] AS field
    FROM producer_config_stats
    WHERE brokers IS NOT NULL AND round(sent_div_requested_mb_per_sec, 9) >= 0.995
)
SELECT requested_mb_per_sec, num_producers, num_groups, group_size, producer_props, consumer_props, num_partitions,
       record_size_byte, replication_factor, num_brokers, broker_type, broker_storage, in_cluster_encryption,
       broker_version, provisioned_throughput, brokers, latency_ms_p99_mean,
       (SELECT count(*) FROM sustained rival
        WHERE rival.field = own.field AND own.load >= rival.load AND own.latency <= rival.latency
          AND (own.load > rival.load OR own.latency < rival.latency)) AS rivals_beaten
FROM sustained own
WHERE NOT EXISTS (
    SELECT 1 FROM sustained rival
    WHERE rival.field = own.field AND rival.load >= own.load AND rival.latency <= own.latency
      AND (rival.load > own.load OR rival.latency < own.latency))
