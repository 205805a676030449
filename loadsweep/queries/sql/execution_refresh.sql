SELECT execution_id, execution_arn, status, start_ts, stop_ts, described_at,
       CASE WHEN execution_id NOT IN (SELECT execution_id FROM executions) THEN 'inserted'
            WHEN is_update THEN 'updated' ELSE 'kept' END AS change,
       (execution_arn IS NOT NULL AND status = 'RUNNING') IS TRUE AS requery
FROM (SELECT *, false AS is_update FROM executions UNION ALL BY NAME SELECT *, true AS is_update FROM execution_updates)
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY described_at DESC, is_update DESC) = 1
