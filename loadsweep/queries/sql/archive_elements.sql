-- Every element of the archived arrays, with the fields that have the right type.
SELECT campaign_id, file_name, element_no,
       if(json_type(test, '$.test_id') IN ('UBIGINT', 'BIGINT'),
          try_cast(test ->> 'test_id' AS BIGINT), NULL) AS test_id,
       if(json_type(test, '$.num_producers') IN ('UBIGINT', 'BIGINT'),
          try_cast(test ->> 'num_producers' AS BIGINT), NULL) AS num_producers,
       if(json_type(test, '$.total_mb_per_sec') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
          try_cast(test ->> 'total_mb_per_sec' AS DOUBLE), NULL) AS total_mb_per_sec,
       if(json_type(test, '$.avg_latency_ms_p50') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
          try_cast(test ->> 'avg_latency_ms_p50' AS DOUBLE), NULL) AS avg_latency_ms_p50,
       if(json_type(test, '$.avg_latency_ms_p99') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
          try_cast(test ->> 'avg_latency_ms_p99' AS DOUBLE), NULL) AS avg_latency_ms_p99,
       if(json_type(test, '$.max_latency_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
          try_cast(test ->> 'max_latency_ms' AS DOUBLE), NULL) AS max_latency_ms,
       if(json_type(test, '$.consumer_total_mb_per_sec') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
          try_cast(test ->> 'consumer_total_mb_per_sec' AS DOUBLE), NULL) AS consumer_total_mb_per_sec
FROM (SELECT *, unnest(tests) AS test, generate_subscripts(tests, 1)::INT - 1 AS element_no FROM archive_files)
