WITH reports AS (
    SELECT *, unnest(['first', 'last']) AS pick,
           regexp_extract(line, '(\d+) records sent,\s*(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)', ['records', 'rate', 'mb']) AS short,
           regexp_extract(line,
               '(\d+) records sent,\s*(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)'
               || ',\s*(\d+(?:\.\d+)?) ms avg latency,\s*(\d+(?:\.\d+)?) ms max latency',
               ['records', 'rate', 'mb', 'avg', 'max']) AS long,
           (short['records'] != '') IS TRUE AS parsed, (long['records'] != '') IS TRUE AS is_full
    FROM file_lines
    WHERE regexp_full_match(file_name, 'test-\d+-producer-\d+\.log')
)
SELECT run_id, file_name, pick, ids[1] AS test_id, try_cast(ids[2] AS INT) AS producer_id, parsed,
       if(parsed, reports.line_no, NULL) AS line_no,
       try_cast(if(is_full, long.records, short.records) AS BIGINT) AS records_sent,
       try_cast(if(is_full, long.rate, short.rate) AS DOUBLE) AS records_per_sec,
       try_cast(if(is_full, long.mb, short.mb) AS DOUBLE) AS mb_per_sec,
       try_cast(long.avg AS DOUBLE) AS avg_latency_ms, try_cast(long.max AS DOUBLE) AS max_latency_ms,
       if(is_full, try_cast(regexp_extract(line, '(\d+(?:\.\d+)?) ?ms 50th', 1) AS DOUBLE), NULL) AS latency_ms_p50,
       if(is_full, try_cast(regexp_extract(line, '(\d+(?:\.\d+)?) ?ms 95th', 1) AS DOUBLE), NULL) AS latency_ms_p95,
       if(is_full, try_cast(regexp_extract(line, '(\d+(?:\.\d+)?) ?ms 99th', 1) AS DOUBLE), NULL) AS latency_ms_p99,
       if(is_full, try_cast(regexp_extract(line, '(\d+(?:\.\d+)?) ?ms 99[.]9th', 1) AS DOUBLE), NULL) AS latency_ms_p999
FROM reports
QUALIFY 1 = row_number() OVER (PARTITION BY run_id, file_name, pick
                               ORDER BY is_full DESC, parsed DESC, if(is_full AND pick = 'first', 1, -1) * reports.line_no)
