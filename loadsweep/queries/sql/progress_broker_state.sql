WITH reports AS (
    SELECT job_id, log_stream, line_no, ts, mb_per_sec, latency_ms_avg, cluster_name
    FROM producer_lines JOIN parsed_progress USING (log_stream, line_no, ts) JOIN test_jobs USING (job_id)
    LEFT JOIN execution_clusters USING (execution_id) LEFT JOIN stacks USING (stack_name)
), taken AS (
    SELECT job_id, log_stream, line_no, broker_id, metric, max(s.ts) AS taken_ts, arg_max(value, s.ts) AS value
    FROM reports r JOIN broker_samples s USING (cluster_name)
    WHERE metric IN ('BytesInPerSec', 'CpuIdle') AND epoch_us(r.ts) - epoch_us(s.ts) BETWEEN 0 AND 300000000
    GROUP BY ALL
)
SELECT job_id, log_stream, line_no, ts, mb_per_sec, latency_ms_avg, count(DISTINCT broker_id) AS brokers, max(taken_ts) AS sample_ts,
       sum(value) FILTER (metric = 'BytesInPerSec') / 1048576 AS broker_mb_in, min(value) FILTER (metric = 'CpuIdle') AS cpu_idle_min,
       first(broker_id ORDER BY value, broker_id) FILTER (metric = 'CpuIdle') AS busiest_broker
FROM reports LEFT JOIN taken USING (job_id, log_stream, line_no)
GROUP BY ALL
