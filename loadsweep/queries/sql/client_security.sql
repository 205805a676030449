SELECT execution_id, option_no,
       CASE WHEN contains(producer, 'SASL_SSL') THEN 'SASL_SSL'
            WHEN contains(producer, 'SSL') THEN 'SSL' ELSE 'PLAINTEXT' END AS producer_protocol,
       CASE WHEN contains(consumer, 'SASL_SSL') THEN 'SASL_SSL'
            WHEN contains(consumer, 'SSL') THEN 'SSL' ELSE 'PLAINTEXT' END AS consumer_protocol,
       coalesce(array_to_string(list_filter(regexp_extract_all(consumer, '\S+'), lambda t: NOT contains(t, 'SSL')), ' '), '')
           AS consumer_extra_props
FROM client_options
