WITH capacities AS (
    SELECT replication_factor, num_groups, acks, num_brokers, broker_type, count(*) AS series_count,
           list(sustainable_mb ORDER BY sustainable_mb)[(count(*) + 1) // 2] AS capacity_mb,
           num_brokers * CASE broker_type WHEN 'm5large' THEN 1 WHEN 'm5xlarge' THEN 2
                         ELSE 2 * regexp_extract(broker_type, 'm5(\d+)xlarge', 1)::HUGEINT END AS size
    FROM max_sustainable_throughput JOIN load_test_facts USING (job_id)
    WHERE sustainable_mb IS NOT NULL AND regexp_full_match(broker_type, 'm5(\d*x)?large')
    GROUP BY replication_factor, num_groups, acks, num_brokers, broker_type
)
SELECT * EXCLUDE (best), best.*
FROM (
    SELECT replication_factor, num_groups, acks, target_mb, count(*) FILTER (capacity_mb >= target_mb) AS candidates,
           first(struct_pack(num_brokers, broker_type, capacity_mb, series_count)
                 ORDER BY size, capacity_mb DESC, num_brokers, broker_type) FILTER (capacity_mb >= target_mb) AS best
    FROM capacities, unnest([50, 120, 300, 600]) AS targets(target_mb)
    GROUP BY ALL
)
