-- The distinct lines that each performance test's producers logged on their first attempt.
SELECT DISTINCT job_id, log_stream, line_no, ts, ingested_at, message
FROM test_jobs JOIN job_attempts USING (job_id) JOIN log_lines USING (log_stream)
WHERE command = 'run-performance-test' AND attempt = 0 AND idx BETWEEN 0 AND num_producers - 1
