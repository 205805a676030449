WITH passed AS (
    SELECT job_id, execution_id, max(stopped_at) + INTERVAL 30 SECONDS AS deadline, num_producers AS expected
    FROM test_jobs JOIN job_attempts USING (job_id)
    WHERE command = 'run-performance-test'
    GROUP BY ALL
    HAVING count(stopped_at) = count(*) AND deadline < (SELECT max(ingested_at) FROM log_lines)
), in_time AS (
    SELECT job_id, log_stream FROM producer_records JOIN passed USING (job_id) WHERE ingested_at <= deadline
), reported AS (
    SELECT job_id, list(idx) AS producers FROM in_time JOIN job_attempts USING (job_id, log_stream) WHERE attempt = 0 GROUP BY ALL
), counted AS (
    SELECT job_id, count(*) AS records FROM in_time GROUP BY ALL
)
SELECT passed.*, coalesce(records, 0) AS found,
       list_filter(range(expected), lambda idx: NOT list_contains(coalesce(producers, []), idx))::INT[] AS missing_producers
FROM passed LEFT JOIN counted USING (job_id) LEFT JOIN reported USING (job_id)
WHERE found < expected
