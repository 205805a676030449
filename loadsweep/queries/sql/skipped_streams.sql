SELECT execution_id, log_stream,
       CASE WHEN line_count = 1 THEN 'single_line'
            WHEN problem IS NOT NULL THEN 'bad_spec'
            WHEN NOT regexp_matches(message, '(producer|consumer)-perf-test\.sh --topic') THEN 'no_command'
            WHEN role IS NULL THEN 'bad_topic'
            WHEN role = 'producer' THEN 'bad_summary'
            ELSE 'missing_metric' END AS reason,
       line_count, ts AS first_ts
FROM numbered_stream_lines
JOIN sweep_specs USING (execution_id)
LEFT JOIN worker_params USING (execution_id, log_stream)
ANTI JOIN producer_stats USING (execution_id, log_stream)
ANTI JOIN consumer_stats USING (execution_id, log_stream)
WHERE place = 1
