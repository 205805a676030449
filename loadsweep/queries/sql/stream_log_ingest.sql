SELECT log_group, (ts AT TIME ZONE 'UTC')::DATE AS log_day, count(*) AS line_count, count(DISTINCT log_stream) AS stream_count,
       count(*) FILTER (message IS NULL) AS null_messages,
       count(*) FILTER (ingested_at > ts + INTERVAL 300 SECONDS) AS late_lines,
       floor(max(epoch_us(ingested_at) - epoch_us(ts)) / 1000)::BIGINT AS max_delay_ms
FROM (SELECT DISTINCT * FROM log_lines)
GROUP BY ALL
