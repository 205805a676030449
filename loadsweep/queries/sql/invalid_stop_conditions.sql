SELECT execution_id, count(*) AS undecided_tests, min(job_id) AS first_job_id
FROM skip_decisions
WHERE decision = 'invalid'
GROUP BY ALL
