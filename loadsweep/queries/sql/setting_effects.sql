WITH cells AS (
    SELECT (execution_id, requested_mb_per_sec, num_producers, group_size, record_size_byte, replication_factor,
            duration_sec, linger_ms) AS context,
           [acks, batch_size, num_partitions::VARCHAR, num_groups::VARCHAR] AS settings,
           avg(latency_ms_p99) AS p99, avg(mb_per_sec_sum) AS mb
    FROM load_test_facts
    WHERE latency_ms_p99 > 0 AND mb_per_sec_sum > 0
    GROUP BY ALL
), couples AS (
    SELECT a, b, list_filter([1, 2, 3, 4], lambda i: a.settings[i] IS DISTINCT FROM b.settings[i]) AS differing
    FROM cells AS a JOIN cells AS b ON a.context IS NOT DISTINCT FROM b.context
)
SELECT ['acks', 'batch_size', 'num_partitions', 'num_groups'][differing[1]] AS setting,
       a.settings[differing[1]] AS value_a, b.settings[differing[1]] AS value_b,
       count(*) AS pairs, exp(avg(ln(b.p99 / a.p99))) AS p99_ratio, exp(avg(ln(b.mb / a.mb))) AS throughput_ratio
FROM couples
WHERE len(differing) = 1 AND value_a < value_b
GROUP BY ALL
