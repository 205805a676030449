WITH skewed AS (
    SELECT *, minute_ts - INTERVAL 1 MINUTE IS DISTINCT FROM lag(minute_ts) OVER (PARTITION BY cluster_name ORDER BY minute_ts) AS opens
    FROM cluster_dashboard
    WHERE mb_in_stddev > 0.75
)
SELECT cluster_name, min(minute_ts) AS start_ts, max(minute_ts) + INTERVAL 1 MINUTE AS end_ts,
       count(*) AS skewed_minutes, max(mb_in_stddev) AS peak_stddev
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY cluster_name ORDER BY minute_ts) AS episode FROM skewed)
GROUP BY cluster_name, episode
