SELECT level::INT AS level, if(level >= 1, broker_type, NULL) AS broker_type, if(level >= 2, num_brokers, NULL) AS num_brokers,
       if(level >= 3, replication_factor, NULL) AS replication_factor, count(*) AS tests,
       count(*) FILTER (saturated) AS saturated_tests, avg(saturated::INT) AS saturated_share,
       count(DISTINCT stack_name) AS stack_count, max(mb_per_sec_sum) FILTER (NOT saturated) AS max_unsaturated_mb
FROM load_test_facts, range(4) AS levels(level)
GROUP BY 1, 2, 3, 4
