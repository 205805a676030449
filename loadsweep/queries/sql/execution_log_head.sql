SELECT execution_id, row_number() OVER (PARTITION BY execution_id ORDER BY ts, log_stream, line_no)::INT AS line_rank,
       log_stream, line_no, ts, count(*) OVER (PARTITION BY execution_id) > 10000 AS truncated
FROM execution_log_extract
QUALIFY line_rank <= 10000
