-- Per-test local results for either choice of producer report.
WITH consumers AS (
    SELECT run_id, test_id, count(*) FILTER (parsed) AS parsed_consumers,
           sum(coalesce(mb_per_sec, 0)) FILTER (parsed) AS consumer_total_mb_per_sec,
           avg(coalesce(mb_per_sec, 0)) FILTER (parsed) AS consumer_avg_mb_per_sec,
           avg(parsed::INT) AS consumer_success_rate
    FROM consumer_file_metrics
    GROUP BY ALL
    HAVING bool_or(parsed)
)
SELECT pick, run_id, test_id, count(*) FILTER (parsed) AS num_producers, coalesce(parsed_consumers, 0) AS num_consumers,
       sum(records_sent)::BIGINT AS total_records_sent, avg(records_per_sec) AS avg_records_per_sec,
       sum(mb_per_sec) AS total_mb_per_sec, avg(mb_per_sec) AS avg_mb_per_sec,
       coalesce(avg(latency_ms_p50), 0) AS avg_latency_ms_p50, coalesce(avg(latency_ms_p95), 0) AS avg_latency_ms_p95,
       coalesce(avg(latency_ms_p99), 0) AS avg_latency_ms_p99, coalesce(avg(latency_ms_p999), 0) AS avg_latency_ms_p999,
       max(coalesce(max_latency_ms, 0)) AS max_latency_ms, avg(parsed::INT) AS producer_success_rate,
       consumer_total_mb_per_sec, consumer_avg_mb_per_sec, consumer_success_rate
FROM producer_file_metrics LEFT JOIN consumers USING (run_id, test_id)
GROUP BY ALL
HAVING bool_or(parsed)
