WITH latencies AS (
    SELECT job_id, avg(try_cast(numbers.p50 AS DOUBLE)) AS latency_ms_p50, avg(try_cast(numbers.p99 AS DOUBLE)) AS latency_ms_p99
    FROM producer_records
    GROUP BY ALL
)
SELECT job_id, execution_id, ordinal, series_no, created_at,
       requested_mb_per_sec, num_producers, num_groups, group_size, producer_props, consumer_props,
       num_partitions, record_size_byte, replication_factor, duration_sec,
       stack_name, num_brokers, broker_type, in_cluster_encryption,
       list_filter(regexp_extract_all(producer_props, '\S+'), lambda t: starts_with(t, 'acks='))[-1][6:] AS acks,
       list_filter(regexp_extract_all(producer_props, '\S+'), lambda t: starts_with(t, 'batch.size='))[-1][12:] AS batch_size,
       list_filter(regexp_extract_all(producer_props, '\S+'), lambda t: starts_with(t, 'linger.ms='))[-1][11:] AS linger_ms,
       mb_per_sec_sum, sent_ratio, sent_ratio < 0.995 AS saturated, latency_ms_p50, latency_ms_p99
FROM sweep_progress
NATURAL JOIN sweep_plan
JOIN online_test_results USING (execution_id, job_id)
JOIN (SELECT job_id, created_at FROM test_jobs) USING (job_id)
JOIN execution_clusters USING (execution_id)
JOIN latencies USING (job_id)
WHERE sent_ratio IS NOT NULL
