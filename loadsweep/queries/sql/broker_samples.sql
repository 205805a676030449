-- The distinct samples that name a broker and have a finite value.
SELECT DISTINCT *, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_ts, ingested_at <= ts + INTERVAL 300 SECONDS AS on_time
FROM broker_metrics
WHERE broker_id IS NOT NULL AND isfinite(value)
