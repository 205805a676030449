WITH last_attempts AS (
    SELECT * FROM job_attempts QUALIFY attempt = max(attempt) OVER (PARTITION BY job_id, idx)
), first_failures AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS failed_workers
    FROM last_attempts
    WHERE status = 'FAILED'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY stopped_at NULLS LAST, idx) = 1
), logs AS (
    SELECT log_stream, count(DISTINCT line_no) AS line_count,
           arg_max(message, line_no) FILTER (regexp_matches(message, '[^\s\x0B]') AND message[1] != '{') AS last_message
    FROM log_lines
    GROUP BY ALL
)
SELECT job_id, execution_id, executions.status AS execution_status, failed_workers, idx,
       if(idx < num_producers, 'producer', 'consumer') AS role, log_stream, stopped_at AS failed_at,
       coalesce(line_count, 0) AS line_count, last_message
FROM first_failures JOIN test_jobs USING (job_id) LEFT JOIN executions USING (execution_id) LEFT JOIN logs USING (log_stream)
WHERE command = 'run-performance-test'
