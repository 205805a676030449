-- Replays the control loop one test at a time.
WITH RECURSIVE tests AS (
    SELECT *, max(ordinal) OVER (PARTITION BY execution_id, series_no) AS series_end FROM sweep_progress
), walk AS (
    SELECT execution_id, 0::BIGINT AS ordinal, 0::BIGINT AS done FROM spec_validation WHERE is_valid
    UNION ALL
    SELECT execution_id, if(decision = 'skip', series_end, ordinal) + 1, done + 1
    FROM walk JOIN tests USING (execution_id, ordinal)
    WHERE decision IN ('continue', 'skip')
), halts AS (
    SELECT execution_id, max(ordinal) AS reached, max(done) AS tests_done FROM walk GROUP BY ALL
)
SELECT halts.execution_id, count(ordinal) = 0 AS finished, min(ordinal) AS next_ordinal,
       first(test_index ORDER BY ordinal) AS next_test_index, tests_done, reached - tests_done AS tests_skipped,
       count(ordinal) AS tests_left, coalesce(sum(duration_sec), 0)::BIGINT AS seconds_left
FROM halts LEFT JOIN sweep_plan ON sweep_plan.execution_id = halts.execution_id AND ordinal >= reached
GROUP BY halts.execution_id, reached, tests_done
