WITH attempts AS (
    SELECT job_id, execution_id, log_stream, idx, num_producers AS expected_producers, group_size
    FROM test_jobs JOIN job_attempts USING (job_id)
    WHERE command = 'run-performance-test' AND group_size > 0
), sent AS (
    SELECT job_id, count(sent_records) AS producers, sum(sent_records) AS sent_records
    FROM attempts LEFT JOIN producer_stats USING (execution_id, log_stream)
    GROUP BY ALL
)
SELECT job_id, (idx - expected_producers) // group_size AS consumer_group, count(*) AS consumers, producers,
       sum(consumed_records) AS consumed_records, sent_records, sum(consumed_records) / nullif(sent_records, 0) AS consumed_share,
       max(records_lag_max) AS records_lag_max, consumers = group_size AND producers = expected_producers AS all_reported
FROM attempts JOIN consumer_stats USING (execution_id, log_stream) JOIN sent USING (job_id)
WHERE idx >= expected_producers
GROUP BY job_id, consumer_group, producers, sent_records, group_size, expected_producers
