SELECT execution_id, log_stream, test_id, series_id, requested_mb_per_sec, num_producers,
       n.records::DOUBLE AS sent_records, n.rate::DOUBLE AS sent_records_sec, n.mb::DOUBLE AS sent_mb_sec,
       n.avg::DOUBLE AS latency_ms_avg, n.max::DOUBLE AS latency_ms_max, n.p50::DOUBLE AS latency_ms_p50,
       n.p95::DOUBLE AS latency_ms_p95, n.p99::DOUBLE AS latency_ms_p99, n.p999::DOUBLE AS latency_ms_p999,
       start_ts, ts AS end_ts, (epoch_us(ts) - epoch_us(start_ts)) / 1e6 / duration_sec AS duration_ratio
FROM (
    SELECT *, regexp_extract(message,
               '(\d+) records sent,\s*(\d+(?:\.\d+)?) records/sec \((\d+(?:\.\d+)?) MB/sec\)'
               || ',\s*(\d+(?:\.\d+)?) ms avg latency,\s*(\d+(?:\.\d+)?) ms max latency'
               || ',\s*(\d+(?:\.\d+)?) ?ms 50th,\s*(\d+(?:\.\d+)?) ?ms 95th'
               || ',\s*(\d+(?:\.\d+)?) ?ms 99th,\s*(\d+(?:\.\d+)?) ?ms 99\.9th',
               ['records', 'rate', 'mb', 'avg', 'max', 'p50', 'p95', 'p99', 'p999']) AS n
    FROM worker_params JOIN numbered_stream_lines USING (execution_id, log_stream)
    WHERE role = 'producer' AND place = line_count AND place > 1
)
WHERE n.records != ''
