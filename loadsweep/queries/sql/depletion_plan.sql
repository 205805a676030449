SELECT execution_id, ordinal, test_index, -1::DOUBLE AS requested_mb_per_sec, 1::BIGINT AS records_per_sec,
       2147483647::BIGINT AS num_records, timeout_hours * 3600 AS duration_sec,
       num_producers + num_groups::BIGINT * group_size AS num_jobs, upper_mb, lower_mb
FROM sweep_plan JOIN depletion_thresholds USING (execution_id)
WHERE upper_mb IS NOT NULL AND timeout_hours IS NOT NULL
