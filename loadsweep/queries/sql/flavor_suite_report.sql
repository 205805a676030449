WITH counted_runs AS (
    SELECT suite_id, flavor, size_factor, last(run_id ORDER BY started_at, run_id) AS run_id
    FROM local_runs JOIN flavor_setups USING (flavor)
    GROUP BY ALL
)
SELECT suite_id, flavor, run_id, count(*) AS total_tests,
       max(total_mb_per_sec) AS max_throughput, avg(total_mb_per_sec) AS avg_throughput,
       min(avg_latency_ms_p50) AS min_p50_latency, max(avg_latency_ms_p50) AS max_p50_latency,
       avg(avg_latency_ms_p50) AS avg_p50_latency, avg_throughput / (size_factor * 50) * 100 AS scaling_efficiency_pct,
       max_throughput / nullif(lag(max_throughput) OVER (PARTITION BY suite_id ORDER BY size_factor), 0) AS scaling_factor,
       row_number() OVER (PARTITION BY suite_id ORDER BY round(max_throughput, 6) DESC, size_factor) = 1 AS is_best
FROM counted_runs JOIN local_results USING (run_id)
GROUP BY suite_id, flavor, run_id, size_factor
