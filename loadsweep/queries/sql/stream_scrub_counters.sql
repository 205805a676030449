SELECT worker_id, worker_role, count(*) AS line_count,
       count(*) FILTER (contains(message, 'TimeoutException')) AS timeout_lines,
       count(*) FILTER (contains(message, 'error')) AS error_lines,
       count(*) FILTER (contains(message, 'WARNING: Exiting before consuming the expected number of messages')) AS warning_lines,
       max(line_no) AS last_line_no, last(message ORDER BY line_no) AS last_message
FROM (SELECT DISTINCT * FROM console_lines)
GROUP BY ALL
