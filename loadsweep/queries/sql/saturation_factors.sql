SELECT grouped_by, if(contains(grouped_by, 'broker_type'), broker_type, NULL) AS broker_type,
       if(contains(grouped_by, 'replication_factor'), replication_factor, NULL) AS replication_factor,
       if(contains(grouped_by, 'acks'), acks, NULL) AS acks, if(contains(grouped_by, 'num_groups'), num_groups, NULL) AS num_groups,
       count(*) AS tests, count(*) FILTER (saturated) AS saturated_tests, avg(saturated::INT) AS saturated_share,
       count(DISTINCT stack_name) AS stack_count, max(mb_per_sec_sum) FILTER (NOT saturated) AS max_unsaturated_mb
FROM load_test_facts,
     unnest(['', 'broker_type', 'replication_factor', 'acks', 'num_groups',
             'broker_type, replication_factor', 'broker_type, acks', 'broker_type, num_groups']) AS sets(grouped_by)
GROUP BY 1, 2, 3, 4, 5
