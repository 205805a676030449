-- Grows the option positions key by key, then counts the combinations with the last key slowest.
WITH RECURSIVE grid AS (
    SELECT execution_id, parameters, json_keys(parameters) AS keys, []::INT[] AS test_index
    FROM sweep_specs
    WHERE problem IS NULL
    UNION ALL
    SELECT execution_id, parameters, keys,
           list_append(test_index, unnest(range(json_array_length(json_extract(parameters, '$.*')[len(test_index) + 1])::INT))::INT)
    FROM grid
    WHERE len(test_index) < len(keys)
), tests AS (
    SELECT *,
           test_index[list_position(keys, 'cluster_throughput_mb_per_sec') + 1:] AS series_index,
           test_index[list_position(keys, 'cluster_throughput_mb_per_sec')] AS at_load,
           test_index[list_position(keys, 'num_producers')] AS at_producers,
           test_index[list_position(keys, 'consumer_groups')] AS at_groups,
           test_index[list_position(keys, 'client_props')] AS at_props,
           test_index[list_position(keys, 'num_partitions')] AS at_partitions,
           test_index[list_position(keys, 'record_size_byte')] AS at_size,
           test_index[list_position(keys, 'replication_factor')] AS at_replicas,
           test_index[list_position(keys, 'duration_sec')] AS at_duration
    FROM grid
    WHERE len(test_index) = len(keys)
)
SELECT execution_id,
       row_number() OVER (PARTITION BY execution_id ORDER BY list_reverse(test_index)) - 1 AS ordinal,
       dense_rank() OVER (PARTITION BY execution_id ORDER BY list_reverse(series_index)) - 1 AS series_no,
       test_index,
       (parameters ->> format('$.cluster_throughput_mb_per_sec[{}]', at_load))::DOUBLE AS requested_mb_per_sec,
       (parameters ->> format('$.num_producers[{}]', at_producers))::INT AS num_producers,
       (parameters ->> format('$.consumer_groups[{}].num_groups', at_groups))::INT AS num_groups,
       (parameters ->> format('$.consumer_groups[{}].size', at_groups))::INT AS group_size,
       (parameters ->> format('$.client_props[{}].producer', at_props)) AS producer_props,
       (parameters ->> format('$.client_props[{}].consumer', at_props)) AS consumer_props,
       (parameters ->> format('$.num_partitions[{}]', at_partitions))::INT AS num_partitions,
       (parameters ->> format('$.record_size_byte[{}]', at_size))::INT AS record_size_byte,
       (parameters ->> format('$.replication_factor[{}]', at_replicas))::INT AS replication_factor,
       (parameters ->> format('$.duration_sec[{}]', at_duration))::INT AS duration_sec
FROM tests
