WITH bins AS (
    SELECT unnest([job_id, NULL]) AS pool, * FROM (SELECT DISTINCT * FROM record_latencies WHERE record_count > 0)
), running AS (
    SELECT *, sum(record_count) OVER (PARTITION BY pool ORDER BY latency_ms) AS so_far, sum(record_count) OVER (PARTITION BY pool) AS total
    FROM bins
), exact AS (
    SELECT pool AS job_id, count(DISTINCT log_stream) AS producers, sum(record_count)::BIGINT AS records,
           min(latency_ms) FILTER (1000 * so_far >= 500 * total) AS latency_ms_p50,
           min(latency_ms) FILTER (1000 * so_far >= 950 * total) AS latency_ms_p95,
           min(latency_ms) FILTER (1000 * so_far >= 990 * total) AS latency_ms_p99,
           min(latency_ms) FILTER (1000 * so_far >= 999 * total) AS latency_ms_p999, max(latency_ms) AS latency_ms_max
    FROM running
    GROUP BY pool
), reported AS (
    SELECT pool, avg(numbers.p50::DOUBLE) AS reported_p50, avg(numbers.p95::DOUBLE) AS reported_p95,
           avg(numbers.p99::DOUBLE) AS reported_p99, avg(numbers.p999::DOUBLE) AS reported_p999
    FROM producer_records JOIN (SELECT DISTINCT pool, job_id FROM bins) USING (job_id)
    WHERE numbers.p50 != ''
    GROUP BY pool
)
SELECT exact.*, reported.* EXCLUDE (pool) FROM exact LEFT JOIN reported ON job_id IS NOT DISTINCT FROM pool
