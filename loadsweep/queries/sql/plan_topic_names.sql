SELECT execution_id, ordinal,
       stem || array_to_string(list_transform(json_keys(parameters),
           lambda key, i: '--' || regexp_replace(key, '[^A-Za-z0-9-]', '-', 'g')[:15] || '-' || test_index[i]), '') AS topic_name,
       stem || '--depletion' AS depletion_topic_name
FROM (SELECT *, format('test-id-{}--throughput-series-id-{}', ordinal, series_no) AS stem FROM sweep_plan)
JOIN sweep_specs USING (execution_id)
