-- Each execution's spec as JSON, and its first problem.
SELECT *,
       CASE
           WHEN spec IS NULL THEN 'bad_json'
           WHEN json_type(parameters) IS DISTINCT FROM 'OBJECT'
             OR NOT list_has_all(json_keys(parameters), [
                    'cluster_throughput_mb_per_sec', 'num_producers', 'consumer_groups', 'client_props',
                    'num_partitions', 'record_size_byte', 'replication_factor', 'duration_sec']) THEN 'missing_key'
           WHEN 0 IN list_transform(json_extract(parameters, '$.*'), lambda o: json_array_length(o)) THEN 'bad_list'
           WHEN false IN flatten([
               list_transform(json_extract(parameters, '$.cluster_throughput_mb_per_sec[*]'),
                   lambda o: json_type(o) IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
               list_transform(
                   json_extract(parameters, '$.num_producers[*]') || json_extract(parameters, '$.num_partitions[*]')
                   || json_extract(parameters, '$.record_size_byte[*]') || json_extract(parameters, '$.duration_sec[*]')
                   || json_extract(parameters, '$.replication_factor[*]'),
                   lambda o: (json_type(o) = 'UBIGINT' AND try_cast(o AS INT) > 0) IS TRUE),
               list_transform(json_extract(parameters, '$.consumer_groups[*]'),
                   lambda o: (json_type(o, '$.num_groups') = 'UBIGINT' AND json_type(o, '$.size') = 'UBIGINT') IS TRUE),
               list_transform(json_extract(parameters, '$.client_props[*]'),
                   lambda o: (json_type(o, '$.producer') = 'VARCHAR' AND json_type(o, '$.consumer') = 'VARCHAR') IS TRUE)
           ]) THEN 'bad_option'
       END AS problem
FROM (
    SELECT execution_id, try_cast(input AS JSON) AS spec, spec -> '$.test_specification.parameters' AS parameters
    FROM executions
)
