WITH points AS (
    SELECT execution_id, series_no, requested_mb_per_sec AS x, ln(latency_ms_p99) AS y
    FROM load_test_facts
    WHERE NOT saturated AND latency_ms_p99 > 0
), fits AS (
    SELECT execution_id, series_no, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM points
    GROUP BY ALL
    HAVING count(DISTINCT x) >= 3
)
SELECT execution_id, series_no, count(*) AS points, max(x) AS top_mb, exp(a) AS idle_latency_ms,
       exp(a + b * max(x)) AS top_latency_ms, exp(sqrt(avg((y - a - b * x) ** 2))) AS error_factor
FROM points JOIN fits USING (execution_id, series_no)
GROUP BY execution_id, series_no, a, b
