WITH RECURSIVE fitted AS (
    SELECT 0 AS passes, stack_name, (acks, linger_ms, replication_factor, num_groups) AS workload,
           ln(latency_ms_p99) - avg(ln(latency_ms_p99)) OVER () AS y, 0::DOUBLE AS stack_effect
    FROM load_test_facts
    WHERE NOT saturated AND latency_ms_p99 > 0 AND stack_name IS NOT NULL
    UNION ALL
    SELECT passes + 1, stack_name, workload, y, avg(y - workload_effect) OVER (PARTITION BY stack_name)
    FROM (SELECT *, avg(y - stack_effect) OVER (PARTITION BY workload) AS workload_effect FROM fitted WHERE passes < 10)
)
SELECT stack_name, count(*) AS tests, exp(max(stack_effect)) AS latency_factor
FROM fitted
WHERE passes = 10
GROUP BY ALL
