SELECT execution_id, stack_name, if(execution_arn IS NULL, saved_log_group, stacks.log_group) AS log_group,
       status, start_ts, coalesce(stop_ts, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS end_ts,
       (execution_arn IS NOT NULL AND status = 'RUNNING') IS TRUE AS requery,
       cluster_id, num_brokers, broker_type, broker_storage, in_cluster_encryption, broker_version, provisioned_throughput
FROM executions JOIN execution_clusters USING (execution_id) LEFT JOIN stacks USING (stack_name)
