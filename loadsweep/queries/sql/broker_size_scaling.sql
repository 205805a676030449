SELECT replication_factor, num_groups,
       CASE WHEN contains(broker_type, 'm5large') THEN 0
            WHEN contains(broker_type, 'm5xlarge') THEN 1
            ELSE try_cast(regexp_extract(broker_type, 'm5(\d+)xlarge', 1) AS INT) END AS size_rank,
       count(*) AS series_count, avg(sustainable_mb / nullif(num_brokers, 0)) AS mb_per_broker_mean,
       max(sustainable_mb / nullif(num_brokers, 0)) AS mb_per_broker_max,
       mb_per_broker_mean / lag(mb_per_broker_mean) OVER (PARTITION BY replication_factor, num_groups ORDER BY size_rank) AS gain
FROM max_sustainable_throughput JOIN load_test_facts USING (job_id)
WHERE first_saturated_mb IS NOT NULL AND size_rank IS NOT NULL
GROUP BY replication_factor, num_groups, size_rank
