WITH steps AS (
    SELECT job_id, lag(job_id) OVER series AS previous_job_id, requested_mb_per_sec, lag(requested_mb_per_sec) OVER series AS previous_mb_per_sec
    FROM load_test_facts
    WINDOW series AS (PARTITION BY execution_id, series_no ORDER BY ordinal)
), bins AS (
    SELECT steps.*, latency_ms,
           sum(if(b.job_id = steps.job_id, 0, record_count)) AS earlier, sum(if(b.job_id = steps.job_id, record_count, 0)) AS later
    FROM steps JOIN (SELECT DISTINCT * FROM record_latencies WHERE record_count > 0) b ON b.job_id IN (steps.job_id, previous_job_id)
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(latency_ms::DOUBLE) OVER upwards - latency_ms AS width,
           abs(sum(earlier) OVER upwards / sum(earlier) OVER whole - sum(later) OVER upwards / sum(later) OVER whole) AS gap
    FROM bins
    WINDOW whole AS (PARTITION BY job_id), upwards AS (PARTITION BY job_id ORDER BY latency_ms)
)
SELECT job_id, previous_job_id, requested_mb_per_sec, previous_mb_per_sec,
       max(gap) AS max_gap, first(latency_ms ORDER BY gap DESC, latency_ms) AS max_gap_at_ms, coalesce(sum(gap * width), 0) AS mean_move_ms,
       sum(latency_ms * later) / sum(later) - sum(latency_ms * earlier) / sum(earlier) AS mean_shift_ms
FROM gaps
GROUP BY ALL
HAVING sum(earlier) > 0 AND sum(later) > 0
