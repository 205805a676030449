SELECT execution_id, series_no, count(*) AS tests, max(mb_per_sec_sum) AS peak_sent_mb,
       first(requested_mb_per_sec ORDER BY ordinal) FILTER (saturated) AS first_saturated_mb,
       max(requested_mb_per_sec) FILTER (is_good) AS sustainable_mb,
       first(job_id ORDER BY requested_mb_per_sec DESC, ordinal) FILTER (is_good) AS job_id,
       first(latency_ms_p99 ORDER BY requested_mb_per_sec DESC, ordinal) FILTER (is_good) AS latency_ms_p99
FROM (SELECT *, NOT bool_or(saturated) OVER (PARTITION BY execution_id, series_no ORDER BY ordinal) AS is_good FROM load_test_facts)
GROUP BY ALL
