SELECT num_producers, num_groups, acks, batch_size, num_partitions, brokers,
       dense_rank() OVER (ORDER BY num_producers, num_groups)::INT - 1 AS row_index,
       dense_rank() OVER (PARTITION BY num_producers, num_groups
                          ORDER BY acks NULLS FIRST, batch_size NULLS FIRST, num_partitions)::INT - 1 AS column_index,
       (dense_rank() OVER (PARTITION BY num_producers, num_groups, acks, batch_size, num_partitions
                           ORDER BY brokers_type_numeric NULLS FIRST, brokers NULLS FIRST)::INT - 1) % 10 AS color_index,
       count(DISTINCT (num_producers, num_groups)) OVER () AS num_rows,
       count(DISTINCT (acks, batch_size, num_partitions)) OVER () AS num_columns
FROM (SELECT DISTINCT num_producers, num_groups, acks, batch_size, num_partitions, brokers, brokers_type_numeric FROM charted_configs)
