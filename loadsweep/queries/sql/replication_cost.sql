SELECT execution_id, replication_factor, count(*) AS tests,
       count(*) FILTER (requested_mb_per_sec <= 0) AS unlimited_tests,
       replication_factor - 1 AS tolerated_failures,
       coalesce(sum(requested_mb_per_sec * duration_sec) FILTER (requested_mb_per_sec > 0), 0) AS payload_mb,
       payload_mb * replication_factor AS stored_mb,
       replication_factor <= num_brokers AS fits_cluster
FROM sweep_plan JOIN execution_clusters USING (execution_id)
GROUP BY execution_id, replication_factor, num_brokers
