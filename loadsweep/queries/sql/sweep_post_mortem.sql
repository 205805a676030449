WITH own AS (
    SELECT DISTINCT execution_id, log_stream, true AS is_own FROM test_jobs JOIN job_attempts USING (job_id)
)
SELECT execution_id, ts::DATE AS log_day, count(ts) AS line_count, count(DISTINCT log_stream) AS stream_count,
       coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes, count(ts) FILTER (is_own IS NULL) AS foreign_lines,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM execution_details e
LEFT JOIN (SELECT DISTINCT * FROM log_lines) l
    ON e.log_group = l.log_group AND floor(epoch(ts)) BETWEEN floor(epoch(start_ts)) AND floor(epoch(end_ts))
LEFT JOIN own USING (execution_id, log_stream)
WHERE status IN ('FAILED', 'ABORTED', 'TIMED_OUT')
GROUP BY ALL
