WITH finished AS (
    SELECT job_id, max(stopped_at) AS last_stop
    FROM job_attempts JOIN test_jobs USING (job_id)
    WHERE num_producers > 0
    GROUP BY ALL
    HAVING count(stopped_at) = count(*)
), tried AS (
    SELECT grace_seconds, last_stop, ready_at, last_stop + to_seconds(grace_seconds) AS given_up_at
    FROM finished JOIN stream_test_completion USING (job_id), unnest([0, 10, 30, 60, 300, 900, 3600, 86400]) AS choices(grace_seconds)
)
SELECT grace_seconds, count(*) AS tests,
       count(*) FILTER (ready_at IS NULL OR ready_at > given_up_at) AS alarms,
       count(*) FILTER (ready_at > given_up_at) AS false_alarms,
       avg(greatest(epoch_us(least(ready_at, given_up_at)) - epoch_us(last_stop), 0)) / 1e6 AS mean_wait_sec
FROM tried
GROUP BY ALL
