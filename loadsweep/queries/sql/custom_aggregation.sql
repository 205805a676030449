SELECT broker_type, num_groups, requested_mb_per_sec, count(*) AS workers,
       first(test_id ORDER BY log_stream, execution_id) AS test_id,
       first(duration_sec ORDER BY log_stream, execution_id) AS duration_sec,
       sum(sent_records) AS sent_records_sum, min(sent_records_sec) AS sent_records_sec_min,
       sum(sent_mb_sec) AS sent_mb_sec_sum, avg(latency_ms_p99) AS latency_ms_p99_mean,
       stddev_samp(latency_ms_p99) AS latency_ms_p99_stdev, max(latency_ms_max) AS latency_ms_max_max
FROM described_producers
WHERE replication_factor = 3
GROUP BY ALL
HAVING count(*) >= 2
