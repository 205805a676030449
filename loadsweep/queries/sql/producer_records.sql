-- The closing records among the producers' lines.
SELECT job_id, log_stream, line_no, ingested_at, record ->> 'error_count' AS errors, record ->> 'test_summary' AS summary,
       try_cast(regexp_extract(summary, '(\d+) records sent,\s*(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)', 3) AS DOUBLE) AS mb_per_sec,
       regexp_extract(summary,
           '(\d+) records sent,\s*(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)'
           || ',\s*(\d+(?:\.\d+)?) ms avg latency,\s*(\d+(?:\.\d+)?) ms max latency'
           || ',\s*(\d+(?:\.\d+)?) ?ms 50th,\s*(\d+(?:\.\d+)?) ?ms 95th'
           || ',\s*(\d+(?:\.\d+)?) ?ms 99th,\s*(\d+(?:\.\d+)?) ?ms 99\.9th',
           ['records', 'rate', 'mb', 'avg', 'max', 'p50', 'p95', 'p99', 'p999']) AS numbers
FROM (SELECT *, try_cast(message AS JSON) AS record FROM producer_lines)
WHERE (record ->> 'type') = 'producer' AND errors IS NOT NULL AND summary IS NOT NULL
