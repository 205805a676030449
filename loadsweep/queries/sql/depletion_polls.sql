WITH possible AS (
    SELECT *, created_at + to_minutes(poll_no) AS poll_ts
    FROM (SELECT *, unnest(range(1, 361))::INT AS poll_no FROM test_jobs WHERE command = 'deplete-credits')
), polls AS (
    SELECT job_id, execution_id, created_at AS since, poll_no, poll_ts, count(*) FILTER (stopped_at <= poll_ts) AS stopped_workers
    FROM possible LEFT JOIN job_attempts USING (job_id)
    GROUP BY job_id, execution_id, created_at, poll_no, poll_ts
    QUALIFY lag(stopped_workers, 1, 0) OVER (PARTITION BY job_id ORDER BY poll_no) = 0
), seen AS (
    SELECT job_id, poll_no, broker_id, minute_ts, value
    FROM polls JOIN execution_clusters USING (execution_id) JOIN stacks USING (stack_name) JOIN broker_samples USING (cluster_name)
    WHERE metric = 'BytesInPerSec' AND ts >= greatest(since, poll_ts - INTERVAL 300 SECONDS) AND ts < poll_ts
), totals AS (
    SELECT job_id, poll_no, sum(high) AS total
    FROM (SELECT job_id, poll_no, broker_id, max(value) AS high FROM seen GROUP BY ALL)
    GROUP BY ALL
), spreads AS (
    SELECT job_id, poll_no, minute_ts, stddev_pop(low) AS spread
    FROM (SELECT job_id, poll_no, minute_ts, broker_id, min(value) AS low FROM seen GROUP BY ALL)
    GROUP BY ALL
)
SELECT job_id, poll_no, poll_ts, stopped_workers, total / 1048576 AS cluster_mb_in,
       coalesce(max(spread), 0) / 1048576 AS broker_mb_stddev
FROM polls LEFT JOIN totals USING (job_id, poll_no) LEFT JOIN spreads USING (job_id, poll_no)
GROUP BY ALL
