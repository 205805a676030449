SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY load_no, groups_no, producers_no, client_no) AS test_id,
       load_option::DOUBLE AS requested_mb_per_sec, (groups_option ->> 'num_groups')::INT AS num_groups,
       producers_option::INT AS num_producers,
       client_option ->> 'producer' AS producer_props, client_option ->> 'consumer' AS consumer_props,
       (parameters ->> '$.num_partitions[0]')::INT AS num_partitions,
       (parameters ->> '$.record_size_byte[0]')::INT AS record_size_byte,
       (parameters ->> '$.replication_factor[0]')::INT AS replication_factor,
       (parameters ->> '$.duration_sec[0]')::INT AS duration_sec,
       coalesce(try_cast(regexp_extract(producer_props, 'buffer\.memory=(\d+)', 1) AS BIGINT), 2147483648) AS buffer_memory
FROM local_specs,
     unnest(json_extract(parameters, '$.cluster_throughput_mb_per_sec[*]')) WITH ORDINALITY AS l(load_option, load_no),
     unnest(json_extract(parameters, '$.consumer_groups[*]')) WITH ORDINALITY AS g(groups_option, groups_no),
     unnest(json_extract(parameters, '$.num_producers[*]')) WITH ORDINALITY AS p(producers_option, producers_no),
     unnest(clients) WITH ORDINALITY AS c(client_option, client_no)
WHERE problem IS NULL
