-- The lines of each log file's latest state. A file without content has one empty line.
SELECT run_id, file_name, try_cast(regexp_extract_all(file_name, '[0-9]+') AS BIGINT[]) AS ids,
       generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (
    SELECT *, string_split(coalesce(content, ''), chr(10)) AS lines
    FROM log_files
    QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY modified_at DESC) = 1
)
