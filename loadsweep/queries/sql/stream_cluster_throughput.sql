SELECT cluster_name, window_start, count(*) AS brokers, sum(high) / 1048576 AS mb_in
FROM (
    SELECT cluster_name, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, broker_id, max(value) AS high
    FROM broker_samples
    WHERE metric = 'BytesInPerSec' AND on_time
    GROUP BY ALL
)
GROUP BY ALL
