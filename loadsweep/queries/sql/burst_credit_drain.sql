WITH runs AS (
    SELECT job_id, cluster_name, epoch_us(min(started_at)) AS first_us, epoch_us(max(stopped_at)) AS last_us
    FROM test_jobs JOIN job_attempts USING (job_id) JOIN execution_clusters USING (execution_id) JOIN stacks USING (stack_name)
    WHERE command = 'run-performance-test'
    GROUP BY ALL
    HAVING count(stopped_at) = count(*) AND first_us < last_us
), balances AS (
    SELECT job_id, broker_id, metric, epoch_us(ts) AS us, value, us <= first_us AS is_before
    FROM runs JOIN broker_samples USING (cluster_name)
    WHERE metric IN ('BurstBalance', 'CPUCreditBalance')
      AND (first_us - epoch_us(ts) BETWEEN 0 AND 900000000 OR epoch_us(ts) - last_us BETWEEN 0 AND 900000000)
), drains AS (
    SELECT job_id, metric, broker_id,
           arg_max(value, us) FILTER (is_before) AS balance_before, arg_min(value, us) FILTER (NOT is_before) AS balance_after,
           (balance_before - balance_after) / ((min(us) FILTER (NOT is_before) - max(us) FILTER (is_before)) / 1e6 / 3600) AS drain_per_hour,
           CASE WHEN drain_per_hour > 0 THEN greatest(balance_after, 0) / drain_per_hour END AS hours_left
    FROM balances
    GROUP BY job_id, metric, broker_id
    HAVING count(DISTINCT is_before) = 2
)
SELECT job_id, metric, count(*) OVER test AS brokers, count(hours_left) OVER test AS draining_brokers,
       broker_id, balance_before, balance_after, drain_per_hour, hours_left
FROM drains
WINDOW test AS (PARTITION BY job_id, metric)
QUALIFY row_number() OVER (PARTITION BY job_id, metric ORDER BY hours_left NULLS LAST, broker_id) = 1
