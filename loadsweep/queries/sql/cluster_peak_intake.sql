WITH peaks AS (
    SELECT cluster_name, to_timestamp(floor(epoch(ts) / 300) * 300) AS period_start, broker_id, max(value) AS high
    FROM broker_samples
    WHERE metric = 'BytesInPerSec'
    GROUP BY ALL
)
SELECT cluster_name, count(*) AS periods,
       max(mb_in) AS peak_mb_in, last(period_start ORDER BY mb_in, period_start) AS peak_start,
       last(mb_in ORDER BY period_start) AS latest_mb_in, max(period_start) AS latest_start
FROM (SELECT cluster_name, period_start, sum(high) / 1048576 AS mb_in FROM peaks GROUP BY ALL)
GROUP BY ALL
