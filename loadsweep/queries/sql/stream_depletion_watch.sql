SELECT job_id, event, poll_ts AS event_ts, cluster_mb_in
FROM (SELECT job_id, unnest(['exceeded', outcome]) AS event, unnest([exceeded_ts, ended_ts]) AS poll_ts FROM depletion_outcomes)
JOIN depletion_polls USING (job_id, poll_ts)
