SELECT cluster_name, if(metric = 'BytesInPerSec', 'in', 'out') AS direction, minute_ts, count(*) AS brokers,
       stddev_pop(low) / 1048576 AS mb_stddev, first(broker_id ORDER BY low, broker_id) AS slowest_broker
FROM (
    SELECT cluster_name, metric, minute_ts, broker_id, min(value) AS low
    FROM broker_samples
    WHERE metric IN ('BytesInPerSec', 'BytesOutPerSec') AND on_time
    GROUP BY ALL
)
GROUP BY ALL
HAVING mb_stddev > 0.75
