SELECT request_id, load_pct,
       num_brokers::DOUBLE * coalesce(disk_mb_s, 500) * 0.7 AS disk_limit_mb,
       num_brokers::DOUBLE * coalesce(network_mb_s, 1000) * 0.6 AS network_limit_mb,
       least(disk_limit_mb, network_limit_mb) AS max_mb,
       max_mb * load_pct / 100 AS recommended_mb
FROM (SELECT *, unnest([30, 40, 50, 60, 70, 80]) AS load_pct FROM stack_names JOIN cluster_requests USING (request_id))
WHERE num_brokers IS NOT NULL
