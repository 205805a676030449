WITH latest_jobs AS (
    SELECT execution_id, test_index, last(job_id ORDER BY created_at, job_id) AS job_id
    FROM test_jobs
    WHERE command = 'run-performance-test'
    GROUP BY ALL
)
SELECT execution_id, ordinal, series_no, requested_mb_per_sec, job_id, decision,
       CASE WHEN bool_or(decision = 'skip') OVER earlier THEN 'skipped'
            WHEN job_id IS NOT NULL THEN 'executed' ELSE 'pending' END AS state
FROM sweep_plan LEFT JOIN latest_jobs USING (execution_id, test_index) LEFT JOIN skip_decisions USING (execution_id, job_id)
WINDOW earlier AS (PARTITION BY execution_id, series_no ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
