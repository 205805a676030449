SELECT cluster_name, broker_id, minute_ts,
       min(value) FILTER (metric = 'BytesInPerSec') / 1048576 AS mb_in,
       avg(value) FILTER (metric = 'BytesOutPerSec') / 1048576 AS mb_out,
       min(value) FILTER (metric = 'BurstBalance') AS burst_balance,
       min(value) FILTER (metric = 'CPUCreditBalance') AS cpu_credit_balance,
       min(value) FILTER (metric = 'CpuIdle') AS cpu_idle,
       max(value) FILTER (metric = 'BwInAllowanceExceeded') AS bw_in_exceeded,
       max(value) FILTER (metric = 'BwOutAllowanceExceeded') AS bw_out_exceeded,
       max(value) FILTER (metric = 'PpsAllowanceExceeded') AS pps_exceeded,
       max(value) FILTER (metric = 'ConntrackAllowanceExceeded') AS conntrack_exceeded,
       max(value) FILTER (metric = 'PartitionCount') AS partition_count
FROM broker_samples
GROUP BY ALL
HAVING coalesce(mb_in, mb_out, burst_balance, cpu_credit_balance, cpu_idle, bw_in_exceeded, bw_out_exceeded,
                pps_exceeded, conntrack_exceeded, partition_count) IS NOT NULL
