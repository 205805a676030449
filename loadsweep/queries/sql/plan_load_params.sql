SELECT execution_id, ordinal,
       if(requested_mb_per_sec > 0, floor(requested_mb_per_sec * 1048576 / num_producers), -1)::BIGINT AS producer_bytes_sec,
       CASE WHEN requested_mb_per_sec <= 0 THEN -1
            WHEN group_size = 0 THEN 0
            ELSE floor(requested_mb_per_sec * 1048576 / group_size) END::BIGINT AS consumer_bytes_sec,
       greatest(1, producer_bytes_sec // record_size_byte) AS records_per_sec,
       if(requested_mb_per_sec > 0, producer_bytes_sec * duration_sec // record_size_byte, 2147483647) AS num_records_producer,
       if(requested_mb_per_sec > 0, consumer_bytes_sec * duration_sec // record_size_byte, 2147483647) AS num_records_consumer,
       num_producers + num_groups::BIGINT * group_size AS num_jobs
FROM sweep_plan
