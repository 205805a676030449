-- The two property texts of every client option of every valid spec.
SELECT execution_id, (generate_subscripts(options, 1) - 1)::INT AS option_no,
       unnest(options) ->> 'producer' AS producer, unnest(options) ->> 'consumer' AS consumer
FROM (SELECT execution_id, json_extract(parameters, '$.client_props[*]') AS options FROM sweep_specs WHERE problem IS NULL)
