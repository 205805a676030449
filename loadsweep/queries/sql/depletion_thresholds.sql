-- The numbers in each execution's depletion configuration.
SELECT execution_id,
       if(json_type(upper) IN ('UBIGINT', 'BIGINT', 'DOUBLE'), try_cast(upper AS DOUBLE), NULL) AS upper_mb,
       if(json_type(lower) IN ('UBIGINT', 'BIGINT', 'DOUBLE'), try_cast(lower AS DOUBLE), NULL) AS lower_mb,
       if(json_type(timeout) IN ('UBIGINT', 'BIGINT', 'DOUBLE'), try_cast(timeout AS DOUBLE), NULL) AS timeout_hours
FROM (
    SELECT execution_id,
           spec -> '$.test_specification.depletion_configuration.upper_threshold.mb_per_sec' AS upper,
           spec -> '$.test_specification.depletion_configuration.lower_threshold.mb_per_sec' AS lower,
           spec -> '$.test_specification.depletion_configuration.approximate_timeout_hours' AS timeout
    FROM sweep_specs
)
