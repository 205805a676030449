WITH described AS (
    SELECT execution_id, log_stream, list((parameter, number_value, text_value) ORDER BY parameter) AS configuration,
           max(number_value) FILTER (parameter = 'cluster_throughput_mb_per_sec') AS requested_mb_per_sec,
           max(text_value) FILTER (parameter = 'round_of_measurement') AS row_value,
           max(text_value) FILTER (parameter = 'consumer.security.protocol') AS column_value,
           max(text_value) FILTER (parameter = 'producer.linger.ms') AS color_value
    FROM flat_test_parameters
    WHERE parameter NOT IN ('test_id', 'throughput_series_id', 'cluster_id', 'duration_sec', 'client_props.consumer')
    GROUP BY ALL
), measured AS (
    SELECT 'producer' AS role, * EXCLUDE (requested_mb_per_sec) FROM producer_stats
    UNION ALL BY NAME
    SELECT 'consumer' AS role, * FROM consumer_stats
)
SELECT role, first(execution_id ORDER BY log_stream, execution_id) AS execution_id, min(log_stream) AS log_stream,
       count(*) AS workers, requested_mb_per_sec, row_value, column_value, color_value,
       (dense_rank() OVER (PARTITION BY role ORDER BY row_value NULLS FIRST) - 1)::INT AS row_index,
       (dense_rank() OVER (PARTITION BY role, row_value ORDER BY column_value NULLS FIRST) - 1)::INT AS column_index,
       ((dense_rank() OVER (PARTITION BY role, row_value, column_value ORDER BY color_value NULLS FIRST) - 1) % 10)::INT
           AS color_index,
       min(sent_mb_sec) AS sent_mb_sec_min, avg(latency_ms_p50) AS latency_ms_p50_mean,
       avg(latency_ms_p99) AS latency_ms_p99_mean, sum(consumed_mb_sec) AS consumed_mb_sec_sum,
       max(records_lag_max) AS records_lag_max_max, max(duration_ratio) AS duration_ratio_max
FROM measured JOIN described USING (execution_id, log_stream)
GROUP BY role, configuration, requested_mb_per_sec, row_value, column_value, color_value
