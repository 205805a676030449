WITH intake AS (
    SELECT cluster_name, window_start, count(*) AS brokers, sum(high) / 1048576 AS mb_in
    FROM (
        SELECT cluster_name, minute_ts - to_minutes(back) AS window_start, broker_id, max(value) AS high
        FROM broker_samples, range(5) AS slides(back)
        WHERE metric = 'BytesInPerSec' AND on_time
        GROUP BY ALL
    )
    GROUP BY ALL
), latency AS (
    SELECT cluster_name, date_trunc('minute', ts) - to_minutes(back) AS window_start, sum(records) AS sent,
           sum(records * latency_ms_avg) AS total, max(latency_ms_max) AS latency_ms_max
    FROM parsed_progress JOIN (SELECT DISTINCT log_group, cluster_name FROM stacks) USING (log_group), range(5) AS slides(back)
    WHERE ingested_at <= ts + INTERVAL 300 SECONDS
    GROUP BY ALL
)
SELECT cluster_name, window_start, coalesce(brokers, 0) AS brokers, mb_in, coalesce(sent, 0)::BIGINT AS records_sent,
       total / nullif(sent, 0) AS latency_ms_avg, latency_ms_max
FROM intake FULL JOIN latency USING (cluster_name, window_start)
