WITH arrived AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingested_at, log_stream, line_no) AS place FROM producer_records
), deadlines AS (
    SELECT job_id, max(stopped_at) + INTERVAL 30 SECONDS AS deadline FROM job_attempts GROUP BY ALL
)
SELECT job_id, count(place) AS summaries,
       if(summaries >= num_producers, max(ingested_at) FILTER (place <= num_producers), NULL) AS ready_at, deadline,
       CASE WHEN ready_at IS NULL THEN 'missing' WHEN ready_at > deadline THEN 'late' ELSE 'ready' END AS state,
       if(count(mb_per_sec) FILTER (place <= num_producers) = num_producers, sum(mb_per_sec) FILTER (place <= num_producers), NULL)
           AS mb_per_sec_sum
FROM test_jobs LEFT JOIN arrived USING (job_id) LEFT JOIN deadlines USING (job_id)
WHERE command = 'run-performance-test'
GROUP BY job_id, num_producers, deadline
