-- Producers with all their test options and cluster properties.
SELECT * FROM producer_stats NATURAL JOIN worker_params JOIN execution_clusters USING (execution_id)
