WITH errors AS (
    SELECT DISTINCT * FROM log_lines
    WHERE (contains(message, 'TimeoutException') OR contains(message, 'error')) AND NOT starts_with(message, '{')
), gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY log_stream ORDER BY ts, line_no) + INTERVAL 30 SECONDS, true) AS opens
    FROM errors
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY log_stream ORDER BY ts, line_no) AS burst_no FROM gaps
)
SELECT log_stream, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS line_count,
       any_value(log_group) FILTER (opens) AS log_group, any_value(message) FILTER (opens) AS first_message
FROM numbered
GROUP BY log_stream, burst_no
