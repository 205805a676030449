SELECT job_id, execution_id, count(line_no) AS summaries,
       CASE WHEN summaries < num_producers THEN 'incomplete'
            WHEN count(mb_per_sec) FILTER (regexp_full_match(errors, '\d+')) < summaries THEN 'unreadable'
            ELSE 'complete' END AS state,
       if(state = 'complete', sum(try_cast(errors AS BIGINT)), NULL)::BIGINT AS error_count_sum,
       if(state = 'complete', sum(mb_per_sec), NULL) AS mb_per_sec_sum,
       if(state = 'complete', min(mb_per_sec), NULL) AS mb_per_sec_min,
       if(requested_mb_per_sec > 0, round(mb_per_sec_sum / requested_mb_per_sec, 9), NULL) AS sent_ratio
FROM test_jobs LEFT JOIN producer_records USING (job_id)
WHERE command = 'run-performance-test'
GROUP BY job_id, execution_id, num_producers, requested_mb_per_sec
