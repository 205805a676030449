-- Configurations with the producer settings that place them in the grid of charts.
SELECT *,
       list_filter(regexp_extract_all(producer_props, '\S+'), lambda t: starts_with(t, 'acks='))[-1][6:] AS acks,
       list_filter(regexp_extract_all(producer_props, '\S+'), lambda t: starts_with(t, 'batch.size='))[-1][12:] AS batch_size,
       list_filter(regexp_extract_all(producer_props, '\S+'), lambda t: starts_with(t, 'security.protocol='))[-1][19:]
           AS security_protocol
FROM producer_config_stats
