WITH sides AS (
    SELECT execution_id, option_no, unnest(['producer', 'consumer']) AS side,
           regexp_extract_all(unnest([producer, consumer]), '\S+') AS tokens
    FROM client_options
)
SELECT execution_id, option_no, side, split_part(token, '=', 1) AS prop_name,
       last(token[instr(token, '=') + 1:] ORDER BY token_no) AS prop_value
FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM sides)
WHERE contains(token, '=')
GROUP BY ALL
