SELECT cluster_name, minute_ts,
       sum(low) FILTER (metric = 'BytesInPerSec') / 1048576 AS mb_in,
       sum(mean) FILTER (metric = 'BytesOutPerSec') / 1048576 AS mb_out,
       stddev_pop(low) FILTER (metric = 'BytesInPerSec') / 1048576 AS mb_in_stddev,
       stddev_pop(low) FILTER (metric = 'BytesOutPerSec') / 1048576 AS mb_out_stddev,
       avg(low) FILTER (metric = 'CpuIdle') AS cpu_idle,
       sum(high) FILTER (metric = 'UnderReplicatedPartitions') AS under_replicated,
       sum(high) FILTER (metric = 'UnderMinIsrPartitionCount') AS under_min_isr,
       sum(high) FILTER (metric = 'PartitionCount') AS partition_count
FROM (
    SELECT cluster_name, minute_ts, metric, broker_id, min(value) AS low, avg(value) AS mean, max(value) AS high
    FROM broker_samples
    GROUP BY ALL
)
GROUP BY ALL
HAVING coalesce(mb_in, mb_out, cpu_idle, under_replicated, under_min_isr, partition_count) IS NOT NULL
