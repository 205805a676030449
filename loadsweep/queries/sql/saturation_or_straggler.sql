SELECT job_id, sent_ratio AS sent_ratio_sum,
       round(mb_per_sec_min / (requested_mb_per_sec / num_producers), 9) AS sent_ratio_min,
       CASE WHEN sent_ratio < 0.995 THEN 'saturated' WHEN sent_ratio_min < 0.995 THEN 'straggler' ELSE 'healthy' END AS verdict
FROM online_test_results JOIN test_jobs USING (job_id)
WHERE sent_ratio IS NOT NULL
