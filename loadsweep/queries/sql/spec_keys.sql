-- The keys of each valid spec in written order, with their options and their names in topics.
SELECT *, row_number() OVER (PARTITION BY execution_id, short_name ORDER BY key_no) AS occurrence
FROM (
    SELECT *, regexp_replace(spec_key, '[^A-Za-z0-9-]', '-', 'g')[:15] AS short_name
    FROM (
        SELECT execution_id, unnest(json_keys(parameters)) AS spec_key,
               generate_subscripts(json_keys(parameters), 1) AS key_no, unnest(json_extract(parameters, '$.*')) AS options
        FROM sweep_specs
        WHERE problem IS NULL
    )
)
