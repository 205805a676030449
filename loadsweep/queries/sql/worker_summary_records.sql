SELECT worker_id, worker_role, coalesce(last_message, '') AS test_summary, timeout_lines AS timeout_exception_count,
       error_lines AS error_count, NULL::BIGINT AS too_few_messages_count,
       json_object('type', worker_role, 'test_summary', test_summary, 'timeout_exception_count', timeout_lines::VARCHAR,
                   'error_count', error_lines::VARCHAR)::VARCHAR AS record_json
FROM stream_scrub_counters
WHERE worker_role = 'producer'
UNION ALL
SELECT worker_id, worker_role, NULL, NULL, NULL, warning_lines,
       json_object('type', worker_role, 'too_few_messages_count', warning_lines::VARCHAR)::VARCHAR
FROM stream_scrub_counters
WHERE worker_role = 'consumer'
