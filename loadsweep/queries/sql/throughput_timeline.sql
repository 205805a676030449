WITH reports AS (
    SELECT *, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_ts,
           regexp_extract(message,
               '(\d+) records sent,\s*(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)'
               || ',\s*(\d+(?:\.\d+)?) ms avg latency,\s*(\d+(?:\.\d+)?) ms max latency',
               ['records', 'rate', 'mb', 'avg', 'max']) AS n
    FROM producer_lines
    WHERE NOT contains(message, '50th') AND n['records'] != ''
)
SELECT job_id, minute_ts, count(DISTINCT log_stream) AS producers_reporting, sum(n.records::BIGINT)::BIGINT AS records_sent,
       sum(n.mb::DOUBLE / stream_reports) AS mb_per_sec,
       sum(n.records::BIGINT * n.avg::DOUBLE) / nullif(records_sent, 0) AS latency_ms_avg, max(n.max::DOUBLE) AS latency_ms_max
FROM (SELECT *, count(*) OVER (PARTITION BY job_id, minute_ts, log_stream) AS stream_reports FROM reports)
GROUP BY job_id, minute_ts
