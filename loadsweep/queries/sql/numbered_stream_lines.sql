-- The extracted lines with their place in their stream.
SELECT *,
       row_number() OVER (PARTITION BY execution_id, log_stream ORDER BY ts, line_no) AS place,
       count(*) OVER (PARTITION BY execution_id, log_stream) AS line_count
FROM execution_log_extract
