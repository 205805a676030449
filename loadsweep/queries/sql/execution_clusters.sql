-- Each execution's stack, and the cluster properties in the stack's name.
SELECT execution_id, stack_name, nullif(field.id, '') AS cluster_id, try_cast(field.brokers AS INT) AS num_brokers,
       nullif(field.type, '') AS broker_type, try_cast(field.storage AS INT) AS broker_storage,
       nullif(field.encryption, '') AS in_cluster_encryption, nullif(field.version, '') AS broker_version,
       coalesce(try_cast(field.throughput AS INT), 0) AS provisioned_throughput
FROM (
    SELECT execution_id,
           if(execution_arn IS NULL, saved_stack_name,
              string_split(string_split(regexp_replace(execution_arn, '^\s+', ''), ':')[-2], '-main')[1]) AS stack_name,
           regexp_extract(stack_name, '(\S+)--(\d+)-([a-zA-Z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?',
                          ['id', 'brokers', 'type', 'storage', 'encryption', 'version', 'throughput']) AS field
    FROM executions
)
