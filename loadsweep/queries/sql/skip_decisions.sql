-- Rewrites the condition's text, replacing an innermost comparison by its value until none is left.
WITH RECURSIVE rewritten AS (
    SELECT job_id, execution_id, sent_ratio, 0 AS step,
           replace((spec -> '$.test_specification.skip_remaining_throughput')::VARCHAR,
                   '"sent_div_requested_mb_per_sec"', coalesce(sent_ratio::VARCHAR, '"unknown"')) AS condition
    FROM online_test_results LEFT JOIN sweep_specs USING (execution_id)
    WHERE state = 'complete'
    UNION ALL
    SELECT job_id, execution_id, sent_ratio, step + 1,
           replace(condition, found.text,
                   if(found.op = 'greater', found.a::DOUBLE > found.b::DOUBLE, found.a::DOUBLE < found.b::DOUBLE)::INT::VARCHAR)
    FROM (
        SELECT *, regexp_extract(condition, '(\{"(greater|less)-than":\[([-+.e\d]+),([-+.e\d]+)(?:,[^\[\]{}]*)?\]\})',
                                 ['text', 'op', 'a', 'b']) AS found
        FROM rewritten
    )
    WHERE found.text != ''
)
SELECT job_id, execution_id, sent_ratio,
       CASE WHEN coalesce(condition, 'null') = 'null' OR try_cast(condition AS DOUBLE) = 0 THEN 'continue'
            WHEN try_cast(condition AS DOUBLE) IS NULL THEN 'invalid'
            ELSE 'skip' END AS decision
FROM rewritten
QUALIFY step = max(step) OVER (PARTITION BY job_id)
