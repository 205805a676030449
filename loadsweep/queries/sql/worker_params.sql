WITH headers AS (
    SELECT *, regexp_extract(message, '--topic\s+(\S+)', 1) || '--' AS topic,
           try_cast(regexp_extract(topic, '--cluster-through-([0-9]+)--', 1) AS INT) AS at_load,
           try_cast(regexp_extract(topic, '--num-producers-([0-9]+)--', 1) AS INT) AS at_producers,
           try_cast(regexp_extract(topic, '--consumer-groups-([0-9]+)--', 1) AS INT) AS at_groups,
           try_cast(regexp_extract(topic, '--client-props-([0-9]+)--', 1) AS INT) AS at_props,
           try_cast(regexp_extract(topic, '--num-partitions-([0-9]+)--', 1) AS INT) AS at_partitions,
           try_cast(regexp_extract(topic, '--record-size-byt-([0-9]+)--', 1) AS INT) AS at_size,
           try_cast(regexp_extract(topic, '--replication-fac-([0-9]+)--', 1) AS INT) AS at_replicas,
           try_cast(regexp_extract(topic, '--duration-sec-([0-9]+)--', 1) AS INT) AS at_duration
    FROM numbered_stream_lines JOIN sweep_specs USING (execution_id)
    WHERE place = 1 AND problem IS NULL AND regexp_matches(message, '(producer|consumer)-perf-test\.sh --topic')
), decoded AS (
    SELECT execution_id, log_stream, if(contains(message, 'producer-perf-test'), 'producer', 'consumer') AS role,
           try_cast(regexp_extract(topic, 'test-id-(\d+)', 1) AS BIGINT) AS test_id,
           try_cast(regexp_extract(topic, 'series-id-(\d+)', 1) AS BIGINT) AS series_id,
           ts AS start_ts,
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
    FROM headers
    WHERE regexp_full_match(topic, 'test-id-\d+--throughput-series-id-\d+(--\S+-\d+)+--')
)
SELECT * REPLACE (trim(regexp_replace(consumer_props, '\s+', ' ', 'g'), ' ') AS consumer_props)
FROM decoded
WHERE COLUMNS(* EXCLUDE (test_id, series_id)) IS NOT NULL
