WITH running AS (
    SELECT *, sum(record_count) OVER (PARTITION BY job_id ORDER BY latency_ms) AS so_far, sum(record_count) OVER (PARTITION BY job_id) AS total
    FROM (SELECT DISTINCT * FROM record_latencies WHERE record_count > 0)
), borders AS (
    SELECT job_id, min(latency_ms) AS tail_above_ms FROM running WHERE 100 * so_far >= 99 * total GROUP BY job_id
), producers AS (
    SELECT job_id, log_stream, tail_above_ms, sum(record_count)::BIGINT AS records,
           coalesce(sum(record_count) FILTER (latency_ms > tail_above_ms), 0)::BIGINT AS tail_records
    FROM running JOIN borders USING (job_id)
    GROUP BY ALL
)
SELECT *, records / sum(records) OVER test AS record_share, tail_records / nullif(sum(tail_records) OVER test, 0) AS tail_share
FROM producers
WINDOW test AS (PARTITION BY job_id)
