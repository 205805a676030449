SELECT execution_id, log_stream, test_id, series_id,
       first(value ORDER BY place) FILTER (metric = 'bytes-consumed-total') / 1048576 AS consumed_mb,
       first(value ORDER BY place) FILTER (metric = 'bytes-consumed-rate') / 1048576 AS consumed_mb_sec,
       first(value ORDER BY place) FILTER (metric = 'records-consumed-total') AS consumed_records,
       first(value ORDER BY place) FILTER (metric = 'records-consumed-rate') AS consumed_records_sec,
       first(value ORDER BY place) FILTER (metric = 'records-lag-max') AS records_lag_max,
       start_ts, max(ts) AS end_ts,
       (epoch_us(max(ts)) - epoch_us(start_ts)) / 1e6 / (duration_sec + max(timeout_ms) FILTER (place = 1) / 1000)
           AS duration_ratio
FROM (
    SELECT *,
           if(place > 1, nullif(regexp_extract(message, '(records|bytes)-consumed-(total|rate)|records-lag-max'), ''), NULL) AS metric,
           try_cast(regexp_extract(regexp_extract_all(message, '\S+')[-1], '^\d+(\.\d+)?$') AS DOUBLE) AS value,
           try_cast(regexp_extract(message, '--timeout (\d+)', 1) AS DOUBLE) AS timeout_ms
    FROM worker_params JOIN numbered_stream_lines USING (execution_id, log_stream)
    WHERE role = 'consumer'
)
GROUP BY execution_id, log_stream, test_id, series_id, start_ts, duration_sec
HAVING count(DISTINCT metric) = 5
