WITH records AS (
    SELECT run_id, file_name, ids[1] AS test_id, last(line ORDER BY line_no) ->> 'test_summary' AS summary
    FROM file_lines
    WHERE regexp_full_match(file_name, 'test-\d+-job-\d+\.log')
      AND starts_with(line, '{') AND contains(line, '"type": "producer"') AND json_valid(line)
    GROUP BY ALL
)
SELECT run_id, test_id, count(*) AS num_producers, sum(n.mb::DOUBLE) AS total_mb_per_sec, avg(n.mb::DOUBLE) AS avg_mb_per_sec,
       avg(n.p50::DOUBLE) AS avg_latency_ms_p50, avg(n.p99::DOUBLE) AS avg_latency_ms_p99, max(n.max::DOUBLE) AS max_latency_ms
FROM (
    SELECT *, regexp_extract(summary,
               '(\d+) records sent,\s*(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)'
               || ',\s*(\d+(?:\.\d+)?) ms avg latency,\s*(\d+(?:\.\d+)?) ms max latency'
               || '(?s).*?(\d+(?:\.\d+)?) ?ms 50th.*?(\d+(?:\.\d+)?) ?ms 99th',
               ['records', 'rate', 'mb', 'avg', 'max', 'p50', 'p99']) AS n
    FROM records
)
WHERE n.mb != ''
GROUP BY ALL
