-- The archived result files; `tests` is null unless a file holds a JSON array.
SELECT campaign_id, file_name,
       if(json_type(try_cast(content AS JSON)) = 'ARRAY', json_extract(try_cast(content AS JSON), '$[*]'), NULL) AS tests
FROM result_files
WHERE ends_with(file_name, '-results.json')
