SELECT log_group, topic, regexp_full_match(topic, 'test-id-\d+--throughput-series-id-\d+((--\S+-\d+)+|--depletion)') AS managed,
       CASE WHEN NOT managed THEN 'foreign' WHEN topic LIKE '%--depletion' THEN 'depletion' ELSE 'test' END AS kind,
       count(DISTINCT log_stream) AS streams, max(ts) AS last_used_ts
FROM (SELECT *, regexp_extract(message, '--topic\s+(\S+)', 1) AS topic FROM log_lines)
WHERE regexp_matches(message, '(producer|consumer)-perf-test\.sh --topic') AND topic != ''
GROUP BY log_group, topic
