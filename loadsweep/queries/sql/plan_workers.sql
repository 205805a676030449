SELECT execution_id, ordinal, idx,
       if(idx < num_producers, 'producer', 'consumer') AS role,
       if(idx < num_producers, NULL, (idx - num_producers) // group_size) AS consumer_group,
       if(idx < num_producers, num_records_producer, num_records_consumer) AS num_records
FROM (SELECT *, unnest(range(num_jobs))::INT AS idx FROM sweep_plan JOIN plan_load_params USING (execution_id, ordinal))
