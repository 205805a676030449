-- Joining the bursts of a job's streams gives the same as finding the pauses among all its error lines.
WITH streams AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS job_streams
    FROM (SELECT DISTINCT job_id, log_stream FROM job_attempts WHERE log_stream IS NOT NULL)
), errors AS (
    SELECT DISTINCT * FROM log_lines JOIN streams USING (log_stream)
    WHERE (contains(message, 'TimeoutException') OR contains(message, 'error')) AND NOT starts_with(message, '{')
), gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY job_id ORDER BY ts, log_stream, line_no) + INTERVAL 30 SECONDS, true) AS opens
    FROM errors
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY job_id ORDER BY ts, log_stream, line_no) AS incident_no FROM gaps
)
SELECT job_id, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT log_stream) AS streams,
       count(DISTINCT log_stream) / job_streams AS stream_share, count(*) AS line_count,
       any_value(log_stream) FILTER (opens) AS first_stream, any_value(message) FILTER (opens) AS first_message
FROM numbered
GROUP BY job_id, job_streams, incident_no
