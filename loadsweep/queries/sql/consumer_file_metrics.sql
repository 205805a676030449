SELECT run_id, file_name, ids[1] AS test_id, try_cast(ids[2] AS INT) AS group_no, try_cast(ids[3] AS INT) AS consumer_id,
       count(*) FILTER (rate.mb != '' OR duration IS NOT NULL) > 0 AS parsed,
       (first(rate.records ORDER BY line_no) FILTER (rate.mb != ''))::DOUBLE AS records_per_sec,
       (first(rate.mb ORDER BY line_no) FILTER (rate.mb != ''))::DOUBLE AS mb_per_sec,
       first(duration ORDER BY line_no) FILTER (duration IS NOT NULL) AS duration_ms
FROM (
    SELECT *, regexp_extract(line, '(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)', ['records', 'mb']) AS rate,
           try_cast(regexp_extract(line, 'end\.ms=(\d+)', 1) AS BIGINT)
               - try_cast(regexp_extract(line, 'start\.ms=(\d+)', 1) AS BIGINT) AS duration
    FROM file_lines
    WHERE regexp_full_match(file_name, 'test-\d+-consumer-\d+-\d+\.log')
)
GROUP BY run_id, file_name, ids
