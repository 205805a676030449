-- Evaluates conditions by rewriting their text, as skip_decisions does.
WITH RECURSIVE rewritten AS (
    SELECT job_id, round(mb_per_sec_sum / requested_mb_per_sec, 9) AS sent_ratio, ready_at,
           replace((spec -> '$.test_specification.skip_remaining_throughput')::VARCHAR,
                   '"sent_div_requested_mb_per_sec"', sent_ratio::VARCHAR) AS condition
    FROM stream_test_completion JOIN test_jobs USING (job_id) JOIN sweep_specs USING (execution_id)
    WHERE mb_per_sec_sum IS NOT NULL AND requested_mb_per_sec > 0
    UNION ALL
    SELECT job_id, sent_ratio, ready_at,
           replace(condition, found.text,
                   if(found.op = 'greater', found.a::DOUBLE > found.b::DOUBLE, found.a::DOUBLE < found.b::DOUBLE)::INT::VARCHAR)
    FROM (
        SELECT *, regexp_extract(condition, '(\{"(greater|less)-than":\[([-+.e\d]+),([-+.e\d]+)(?:,[^\[\]{}]*)?\]\})',
                                 ['text', 'op', 'a', 'b']) AS found
        FROM rewritten
    )
    WHERE found.text != ''
)
SELECT job_id, execution_id, series_id, requested_mb_per_sec, sent_ratio, ready_at AS alert_ts
FROM rewritten JOIN test_jobs USING (job_id)
WHERE try_cast(condition AS DOUBLE) != 0
