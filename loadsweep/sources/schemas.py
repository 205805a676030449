"""Explicit schemas for the input tables. Schema inference is never used."""

_EXECUTION_SCHEMA = """execution_id bigint, execution_arn string, status string, start_ts timestamp,
    stop_ts timestamp, input string, described_at timestamp"""

TABLE_SCHEMAS = {
    # One row per cluster and its test infrastructure.
    "stacks": "stack_name string, log_group string, cluster_name string, created_at timestamp",
    # One row per sweep over a test grid; `input` is its spec. Manually saved executions have no ARN.
    "executions": f"{_EXECUTION_SCHEMA}, saved_stack_name string, saved_log_group string",
    # Additional execution snapshots, possibly out of order or duplicated.
    "execution_updates": _EXECUTION_SCHEMA,
    # One row per submitted test or credit depletion job.
    "test_jobs": """job_id bigint, execution_id bigint, command string, created_at timestamp,
        test_index array<int>, series_id bigint, requested_mb_per_sec double, num_producers int,
        num_groups int, group_size int""",
    # One row per attempt of a job's worker; producers have the lowest `idx`.
    "job_attempts": """job_id bigint, idx int, attempt int, log_stream string, status string,
        started_at timestamp, stopped_at timestamp""",
    # The log store. Rows with the same stream and line number are duplicates.
    "log_lines": """log_group string, log_stream string, ts timestamp, line_no bigint, message string,
        ingested_at timestamp""",
    # Record latency histogram per producer. Rows with the same stream and latency are duplicates.
    "record_latencies": "job_id bigint, log_stream string, latency_ms int, record_count bigint",
    # Broker metric samples. Rows with the same cluster, broker, metric and timestamp are duplicates.
    "broker_metrics": """cluster_name string, broker_id bigint, metric string, ts timestamp, value double,
        ingested_at timestamp""",
    # Unfiltered tool output. Rows with the same worker and line number are duplicates.
    "console_lines": """worker_id bigint, worker_role string, line_no bigint, message string,
        ingested_at timestamp""",
    # One row per results folder of tests run from a single load host.
    "local_runs": """run_id bigint, suite_id bigint, flavor string, started_at timestamp, spec string,
        cpu_cores int, available_memory_mb int, num_brokers int""",
    # Version history of the files in a results folder; unreadable versions have no content.
    "log_files": "run_id bigint, file_name string, modified_at timestamp, content string",
    # Archived `FLAVOR-results.json` files.
    "result_files": "campaign_id bigint, file_name string, content string",
    # Clusters that are planned but not deployed.
    "cluster_requests": """request_id bigint, name_prefix string, bootstrap_brokers string,
        instance_type string, brokers_per_zone int, private_subnets int, volume_gb int,
        encrypt_in_cluster boolean, broker_version string, disk_mb_s int, network_mb_s int""",
}
