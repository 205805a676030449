WITH watched AS (
    SELECT *, min(poll_ts) FILTER (stopped_workers = 0 AND cluster_mb_in > upper_mb)
                  OVER (PARTITION BY job_id ORDER BY poll_no) AS exceeded_ts
    FROM depletion_polls JOIN test_jobs USING (job_id) JOIN depletion_thresholds USING (execution_id)
    WHERE upper_mb IS NOT NULL
)
SELECT job_id,
       CASE WHEN stopped_workers > 0 THEN 'aborted'
            WHEN if(lower_mb IS NULL, poll_ts = exceeded_ts, poll_ts > exceeded_ts AND cluster_mb_in < lower_mb) THEN 'depleted'
            WHEN poll_no = 360 THEN 'timed_out' END AS outcome,
       poll_no AS polls, exceeded_ts, poll_ts AS ended_ts
FROM watched
WHERE outcome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY poll_no) = 1
