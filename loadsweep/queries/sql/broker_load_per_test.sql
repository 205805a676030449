WITH spans AS (
    SELECT job_id, execution_id, min(started_at) AS from_ts, max(stopped_at) AS to_ts
    FROM test_jobs JOIN job_attempts USING (job_id)
    WHERE command = 'run-performance-test'
    GROUP BY ALL
    HAVING from_ts IS NOT NULL AND to_ts IS NOT NULL
), seen AS (
    SELECT job_id, broker_id, metric, value, count(*) OVER (PARTITION BY job_id, broker_id, metric) AS samples
    FROM spans JOIN execution_clusters USING (execution_id) JOIN stacks USING (stack_name) JOIN broker_samples USING (cluster_name)
    WHERE ts >= from_ts AND ts < to_ts
)
SELECT job_id, from_ts, to_ts, count(DISTINCT broker_id) AS brokers_seen,
       sum(value / samples) FILTER (metric = 'BytesInPerSec') / 1048576 AS broker_mb_in,
       min(value) FILTER (metric = 'CpuIdle') AS cpu_idle_min,
       min(value) FILTER (metric = 'BurstBalance') AS burst_balance_min,
       max(value) FILTER (metric = 'UnderReplicatedPartitions') AS under_replicated_max,
       max(value) FILTER (metric LIKE '%AllowanceExceeded') AS shaping_max
FROM spans LEFT JOIN seen USING (job_id)
GROUP BY ALL
