SELECT stack_name, status, count(*) AS execution_count, max(start_ts) AS last_start_ts
FROM executions JOIN execution_clusters USING (execution_id)
WHERE execution_arn IS NOT NULL
GROUP BY ALL
