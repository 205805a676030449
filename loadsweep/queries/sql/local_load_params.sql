SELECT run_id, test_id, floor(requested_mb_per_sec * 1048576 / record_size_byte)::BIGINT AS records_per_sec,
       records_per_sec * duration_sec AS num_records, floor(num_records / num_producers)::BIGINT AS consumer_messages,
       num_producers + 6::BIGINT * num_groups AS num_jobs, duration_sec * 1000::BIGINT + 10000 AS timeout_ms,
       format('perf-test-{}-throughput-{}-consumers-{}',
              test_id, regexp_replace(requested_mb_per_sec::VARCHAR, '\.0$', ''), num_groups) AS topic_name
FROM local_plan
