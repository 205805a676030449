WITH expected AS (
    SELECT run_id, format('test-{}-producer-{}.log', test_id, n) AS file_name FROM local_plan, range(num_producers) AS r(n)
    UNION ALL
    SELECT run_id, format('test-{}-consumer-{}-{}.log', test_id, n // 6, n) FROM local_plan, range(6 * num_groups) AS r(n)
), found AS (
    SELECT run_id, file_name, parsed FROM producer_file_metrics WHERE pick = 'first'
    UNION ALL
    SELECT run_id, file_name, parsed FROM consumer_file_metrics
)
SELECT run_id, file_name, try_cast(regexp_extract(file_name, '\d+') AS BIGINT) AS test_id,
       CASE WHEN found.file_name IS NULL THEN 'missing'
            WHEN expected.file_name IS NULL THEN 'unexpected'
            WHEN NOT parsed THEN 'unparsed' END AS problem
FROM expected FULL JOIN found USING (run_id, file_name)
WHERE problem IS NOT NULL
  AND run_id IN (SELECT run_id FROM local_runs)
  AND run_id NOT IN (SELECT run_id FROM log_files WHERE regexp_full_match(file_name, 'test-\d+-job-\d+\.log'))
