SELECT request_id,
       if(bootstrap_brokers IS NULL, brokers_per_zone * greatest(coalesce(private_subnets, 3), 3), NULL) AS num_brokers,
       if(bootstrap_brokers IS NULL,
          name_prefix || num_brokers || '-' || regexp_replace(instance_type, '[^A-Za-z0-9]', '', 'g') || '-' || volume_gb
              || if(encrypt_in_cluster, '-t-', '-f-') || regexp_replace(broker_version, '[^A-Za-z0-9]', '', 'g'),
          name_prefix) AS stack_name
FROM cluster_requests
