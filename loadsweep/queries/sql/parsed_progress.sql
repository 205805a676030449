-- The distinct progress lines with their figures.
SELECT DISTINCT log_group, log_stream, line_no, ts, ingested_at, n.records::BIGINT AS records, n.mb::DOUBLE AS mb_per_sec,
       n.avg::DOUBLE AS latency_ms_avg, n.max::DOUBLE AS latency_ms_max
FROM (
    SELECT *, regexp_extract(message,
                  '(\d+) records sent,\s*(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)'
                  || ',\s*(\d+(?:\.\d+)?) ms avg latency,\s*(\d+(?:\.\d+)?) ms max latency',
                  ['records', 'rate', 'mb', 'avg', 'max']) AS n
    FROM log_lines
    WHERE NOT contains(message, '50th') AND n['records'] != ''
)
