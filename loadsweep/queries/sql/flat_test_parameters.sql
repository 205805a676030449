WITH RECURSIVE chosen AS (
    SELECT *, regexp_extract(message, '--topic\s+(\S+)', 1) AS topic,
           try_cast(regexp_extract_all(topic, '--' || short_name || '-(\d+)\b', 1)[occurrence] AS INT) AS option_no
    FROM worker_params JOIN numbered_stream_lines USING (execution_id, log_stream) JOIN spec_keys USING (execution_id)
    WHERE place = 1
), nodes AS (
    SELECT execution_id, log_stream, spec_key AS parameter, [0, key_no] AS priority,
           json_extract(options, '$[*]')[option_no + 1] AS value
    FROM chosen
    UNION ALL
    SELECT execution_id, log_stream, parameter || '.' || unnest(json_keys(value)),
           priority || [generate_subscripts(json_keys(value), 1)], unnest(json_extract(value, '$.*'))
    FROM nodes
    WHERE json_type(value) = 'OBJECT'
), facts AS (
    SELECT execution_id, log_stream,
           to_json(struct_pack(test_id, throughput_series_id := series_id, cluster_id, num_brokers, broker_type,
                               broker_storage, in_cluster_encryption, broker_version, provisioned_throughput)) AS fields
    FROM worker_params JOIN execution_clusters USING (execution_id)
), candidates AS (
    SELECT * FROM nodes
    UNION ALL
    SELECT execution_id, log_stream, side || '.' || prop_name, [1], to_json(prop_value)
    FROM chosen JOIN client_properties USING (execution_id, option_no)
    WHERE spec_key = 'client_props'
    UNION ALL
    SELECT execution_id, log_stream, unnest(json_keys(fields)), [2], unnest(json_extract(fields, '$.*')) FROM facts
)
SELECT execution_id, log_stream, parameter,
       if(json_type(value) IN ('UBIGINT', 'BIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL) AS number_value,
       if(number_value IS NULL, value ->> '$', NULL) AS text_value
FROM candidates
WHERE json_type(value) NOT IN ('NULL', 'OBJECT')
QUALIFY row_number() OVER (PARTITION BY execution_id, log_stream, parameter ORDER BY priority DESC) = 1
