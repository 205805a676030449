SELECT DISTINCT execution_id, log_stream, line_no, ts, message
FROM log_lines JOIN execution_details USING (log_group)
WHERE floor(epoch(ts)) BETWEEN floor(epoch(start_ts)) AND floor(epoch(end_ts))
  AND (regexp_matches(message, '(producer|consumer)-perf-test\.sh --topic')
       OR regexp_matches(message, '^\d+ records sent.*99\.9th')
       OR regexp_matches(message, 'consumer-fetch-manager-metrics:((records|bytes)-consumed-(total|rate)|records-lag-max):\{\S+\}'))
