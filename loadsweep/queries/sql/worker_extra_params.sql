WITH headers AS (
    SELECT *, regexp_extract(message, '--topic\s+(\S+)', 1) || '--' AS topic
    FROM numbered_stream_lines
    WHERE place = 1 AND regexp_matches(message, '(producer|consumer)-perf-test\.sh --topic')
)
SELECT execution_id, log_stream, spec_key,
       try_cast(regexp_extract_all(topic, '--' || short_name || '-(\d+)\b', 1)[occurrence] AS INT) AS option_no,
       json_extract(options, '$[*]')[option_no + 1]::VARCHAR AS option_json
FROM headers JOIN spec_keys USING (execution_id)
WHERE regexp_full_match(topic, 'test-id-\d+--throughput-series-id-\d+(--\S+-\d+)+--')
  AND option_json IS NOT NULL
  AND spec_key NOT IN ('cluster_throughput_mb_per_sec', 'num_producers', 'consumer_groups', 'client_props',
                       'num_partitions', 'record_size_byte', 'replication_factor', 'duration_sec')
