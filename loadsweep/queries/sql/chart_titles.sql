SELECT num_producers, num_groups, acks, batch_size, num_partitions, count(*) AS configurations,
       concat_ws(chr(10),
           concat_ws(', ',
               'broker_version=' || if(count(DISTINCT [broker_version]) > 1, 'mixed', min(broker_version)::VARCHAR),
               'broker_storage=' || if(count(DISTINCT [broker_storage]) > 1, 'mixed', min(broker_storage)::VARCHAR),
               'provisioned_throughput=' || if(count(DISTINCT [provisioned_throughput]) > 1, 'mixed', min(provisioned_throughput)::VARCHAR),
               'in_cluster_encryption=' || if(count(DISTINCT [in_cluster_encryption]) > 1, 'mixed', min(in_cluster_encryption)::VARCHAR),
               'security_protocol=' || if(count(DISTINCT [security_protocol]) > 1, 'mixed', min(security_protocol)::VARCHAR)),
           format('num_producers={}, num_groups={}', num_producers, num_groups),
           concat_ws(', ', 'acks=' || acks, 'batch_size=' || batch_size, 'num_partitions=' || num_partitions)) AS title
FROM charted_configs
GROUP BY num_producers, num_groups, acks, batch_size, num_partitions
