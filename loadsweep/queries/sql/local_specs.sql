-- Each local run's standard keys after defaults, and its first problem.
WITH given AS (
    SELECT run_id, try_cast(spec AS JSON) AS document, document -> '$.test_specification.parameters' AS written FROM local_runs
), completed AS (
    SELECT run_id, document AS spec,
           if(list_has_all(json_keys(written), ['cluster_throughput_mb_per_sec', 'consumer_groups']), json_object(
               'cluster_throughput_mb_per_sec', written -> 'cluster_throughput_mb_per_sec',
               'consumer_groups', written -> 'consumer_groups',
               'num_producers', coalesce(written -> 'num_producers', '[6]'::JSON),
               'num_partitions', coalesce(written -> 'num_partitions', '[36]'::JSON),
               'replication_factor', coalesce(written -> 'replication_factor', '[3]'::JSON),
               'duration_sec', coalesce(written -> 'duration_sec', '[300]'::JSON),
               'record_size_byte', coalesce(written -> 'record_size_byte', '[1024]'::JSON),
               'client_props', coalesce(written -> 'client_props',
                   '[{"producer": "acks=all linger.ms=5 batch.size=262114 buffer.memory=2147483648"}]'::JSON)), NULL) AS parameters,
           list_transform(json_extract(parameters, '$.client_props[*]'), lambda o: if(json_type(o) = 'OBJECT', json_object(
               'producer', coalesce(json_extract(o, '$.producer'), '""'::JSON),
               'consumer', coalesce(json_extract(o, '$.consumer'), '""'::JSON)), o)) AS clients
    FROM given
)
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
               list_transform(clients,
                   lambda o: (json_type(o, '$.producer') = 'VARCHAR' AND json_type(o, '$.consumer') = 'VARCHAR') IS TRUE)
           ]) THEN 'bad_option'
       END AS problem
FROM completed
