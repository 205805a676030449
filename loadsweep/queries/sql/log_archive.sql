SELECT log_group, log_stream, count(*) AS line_count, max(line_no) - count(*) AS missing_lines,
       min(ts) AS first_ts, max(ts) AS last_ts,
       first(message ORDER BY ts, line_no) AS first_message, last(message ORDER BY ts, line_no) AS last_message
FROM (SELECT DISTINCT * FROM log_lines)
GROUP BY ALL
