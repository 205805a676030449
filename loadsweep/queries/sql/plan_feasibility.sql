SELECT run_id, test_id, 256::BIGINT * num_producers AS required_memory_mb, num_producers + 6::BIGINT * num_groups AS processes,
       coalesce(available_memory_mb, 8192) < 2048 AS low_memory,
       coalesce(available_memory_mb, 8192) < required_memory_mb AS memory_short,
       processes > 2 * coalesce(cpu_cores, 4) AS too_many_processes,
       num_producers > 2 * num_brokers AS too_many_producers
FROM local_plan JOIN local_runs USING (run_id)
