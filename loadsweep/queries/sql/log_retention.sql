WITH stored AS (
    SELECT DISTINCT log_group, log_stream, line_no, ts, if(log_group IN (SELECT log_group FROM stacks), 365, 7) AS retention_days
    FROM log_lines
), passes(as_of, pass_before) AS (
    VALUES (TIMESTAMPTZ '2026-01-01 00:00:00+00', NULL), (TIMESTAMPTZ '2026-08-04 04:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00')
), judged AS (
    SELECT *, ts + to_hours(24 * retention_days) < as_of AS goes
    FROM stored, passes
    WHERE pass_before IS NULL OR ts + to_hours(24 * retention_days) >= pass_before
)
SELECT as_of, log_group, retention_days, count(*) FILTER (goes) AS expired_lines, count(*) FILTER (NOT goes) AS kept_lines,
       count(DISTINCT (log_stream, goes)) - count(DISTINCT log_stream) AS cut_streams, min(ts) FILTER (NOT goes) AS oldest_ts
FROM judged
GROUP BY ALL
