SELECT job_id, lag(job_id) OVER runs AS previous_job_id,
       latency_ms_p99 / nullif(lag(latency_ms_p99) OVER runs, 0) AS p99_change,
       mb_per_sec_sum / nullif(lag(mb_per_sec_sum) OVER runs, 0) AS throughput_change,
       saturated AND NOT lag(saturated) OVER runs AS newly_saturated
FROM load_test_facts
WHERE stack_name IS NOT NULL
WINDOW runs AS (PARTITION BY stack_name,
       requested_mb_per_sec, num_producers, num_groups, group_size, producer_props, consumer_props,
       num_partitions, record_size_byte, replication_factor, duration_sec ORDER BY created_at, job_id)
QUALIFY previous_job_id IS NOT NULL
