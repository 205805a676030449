-- Cuts each execution at every start and stop, and counts the attempts that run in each piece.
WITH spans AS (
    SELECT execution_id, epoch_us(start_ts) AS opens, greatest(epoch_us(coalesce(stop_ts, described_at)), opens) AS closes FROM executions
), runs AS (
    SELECT execution_id, command = 'run-performance-test' AS is_test,
           greatest(epoch_us(started_at), opens) AS begins, least(coalesce(epoch_us(stopped_at), closes), closes) AS ends
    FROM spans JOIN test_jobs USING (execution_id) JOIN job_attempts USING (job_id)
    WHERE command IN ('run-performance-test', 'deplete-credits') AND started_at IS NOT NULL AND begins < ends
), pieces AS (
    SELECT *, lead(instant) OVER (PARTITION BY execution_id ORDER BY instant) - instant AS micros
    FROM (SELECT DISTINCT execution_id, unnest([begins, ends]) AS instant FROM runs)
), busy AS (
    SELECT execution_id, instant, micros, count(*) AS workers, bool_or(is_test) AS testing
    FROM pieces JOIN runs USING (execution_id)
    WHERE begins <= instant AND instant < ends
    GROUP BY ALL
), times AS (
    SELECT execution_id, sum(micros) FILTER (testing) AS tested, sum(micros) FILTER (NOT testing) AS depleted,
           max(workers) AS peak, first(instant ORDER BY workers DESC, instant) AS peak_instant
    FROM busy
    GROUP BY ALL
), work AS (
    SELECT execution_id, sum(ends - begins) FILTER (is_test) AS test_work, sum(ends - begins) FILTER (NOT is_test) AS depletion_work
    FROM runs
    GROUP BY ALL
)
SELECT execution_id, (closes - opens) / 1e6 AS span_sec, coalesce(tested, 0) / 1e6 AS test_sec, coalesce(depleted, 0) / 1e6 AS depletion_sec,
       (closes - opens - coalesce(tested, 0) - coalesce(depleted, 0)) / 1e6 AS idle_sec,
       2 * coalesce(test_work, 0) / 36e8 AS test_cpu_hours, 2 * coalesce(depletion_work, 0) / 36e8 AS depletion_cpu_hours,
       coalesce(peak, 0) AS peak_workers, make_timestamptz(peak_instant) AS peak_ts
FROM spans LEFT JOIN times USING (execution_id) LEFT JOIN work USING (execution_id)
