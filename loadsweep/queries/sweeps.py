"""Cloud sweep queries that derive worker, configuration and chart data from executions and raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsweep.frames import derive, skew_join
from loadsweep.operators import (
    charts,
    configurations,
    execution_logs,
    executions,
    parameters,
    pooled_latency,
    workers,
)
from loadsweep.queries.snapshot import load_snapshot
from loadsweep.session import materialize
from loadsweep.sources.tables import Tables

# Parameter combinations excluded from the standard latency charts.
EXCLUDED_CHART_CONFIGS = (
    {"broker_type": "t3small", "replication_factor": 3},
    {"broker_type": "m5large", "replication_factor": 1},
    {"broker_type": None, "replication_factor": 3},
)

# Layout of `parameter_grid_report`: the parameters whose string values set row, column and colour, and the measures.
GRID_KEYS = {
    "row_value": "round_of_measurement",
    "column_value": "consumer.security.protocol",
    "color_value": "producer.linger.ms",
}
GRID_MEASURES = (
    ("sent_mb_sec", "min"),
    ("latency_ms_p50", "mean"),
    ("latency_ms_p99", "mean"),
    ("consumed_mb_sec", "sum"),
    ("records_lag_max", "max"),
    ("duration_ratio", "max"),
)

_TIMING_COLUMNS = ("start_ts", "end_ts", "duration_ratio")


def sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart points for seven metrics per configuration from executions and raw worker logs.

    `jobs.sweeps.report_sweeps` takes the as-of time, grouping and filters as arguments, and also writes the
    intermediate tables.
    """
    group_keys = [
        *configurations.get_configuration_keys(),
        "brokers",
        "acks",
        "batch_size",
    ]
    return charts.build_points(
        load_snapshot(spark, data_dir).producer_configs, group_keys
    )


def execution_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each execution's stack, log group, time range and cluster properties.

    `jobs.sweeps.save_details` saves them for reuse.
    """
    return load_snapshot(spark, data_dir).details


def execution_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest updates to the executions, and report what changed and which are still running.

    `jobs.sweeps.refresh_executions` upserts the same rows into a stored copy.
    """
    tables = Tables(spark, data_dir)
    return executions.build_refresh_report(
        executions.apply_updates(tables["executions"], tables["execution_updates"])
    )


def execution_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sweeps by stack and status."""
    return executions.count_by_status(Tables(spark, data_dir)["executions"])


def execution_log_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the command, summary and consumer metric log lines of each execution."""
    snapshot = load_snapshot(spark, data_dir)
    return execution_logs.extract_execution_lines(
        snapshot.tables["log_lines"], snapshot.details
    )


def execution_log_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10000 relevant lines of each execution, showing where a capped log query would truncate."""
    snapshot = load_snapshot(spark, data_dir)
    return execution_logs.get_first_lines(
        snapshot.tables["log_lines"], snapshot.details
    )


def worker_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's role and test options, decoded from the topic in its command line."""
    snapshot = load_snapshot(spark, data_dir)
    return workers.get_worker_params(snapshot.streams, snapshot.specs)


def worker_extra_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's non-standard spec options, for use as grouping keys."""
    snapshot = load_snapshot(spark, data_dir)
    return workers.get_extra_params(snapshot.streams, snapshot.specs)


def flat_test_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each worker's spec options, client settings, ids and cluster properties into named numbers or strings."""
    snapshot = load_snapshot(spark, data_dir)
    decoded_df = workers.decode_workers(snapshot.streams, snapshot.specs_with_clusters)
    return parameters.with_parameters(decoded_df, snapshot.specs).selectExpr(
        *workers.STREAM_KEY, "inline(parameters)"
    )


def producer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and latency for each producer.

    `jobs.sweeps.report_sweeps` writes them with all test parameters and cluster properties.
    """
    snapshot = load_snapshot(spark, data_dir)
    return workers.producer_stats(snapshot.streams, snapshot.specs).select(
        *workers.STREAM_KEY,
        "test_id",
        "series_id",
        "requested_mb_per_sec",
        "num_producers",
        *workers.PRODUCER_MEASURES,
        *_TIMING_COLUMNS,
    )


def consumer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, rate and lag for each consumer.

    `jobs.sweeps.report_sweeps` writes them with all test parameters and cluster properties, and reports the
    incomplete ones.
    """
    snapshot = load_snapshot(spark, data_dir)
    consumers_df = workers.consumer_stats(snapshot.streams, snapshot.specs)
    return consumers_df.select(
        *workers.STREAM_KEY,
        "test_id",
        "series_id",
        *workers.CONSUMER_MEASURES,
        *_TIMING_COLUMNS,
    )


def skipped_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worker streams that produce no statistics, with the reason each was skipped.

    `jobs.sweeps.report_sweeps` writes this table.
    """
    snapshot = load_snapshot(spark, data_dir)
    return workers.skipped_streams(
        workers.summarize_streams(snapshot.worker_lines, with_line_count=True),
        snapshot.specs,
    )


def producer_config_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency and throughput statistics per tested configuration, across all executions."""
    return load_snapshot(spark, data_dir).producer_configs


def consumer_config_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumed volume, rate and lag per tested configuration, across all executions."""
    return configurations.consumer_config_stats(
        load_snapshot(spark, data_dir).consumers
    )


def custom_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate producers with replication factor 3 by broker type, consumer group count and requested load.

    Groups with fewer than two producers are dropped.
    """
    return configurations.aggregate_workers(
        load_snapshot(spark, data_dir).producers,
        keys=["broker_type", "num_groups", "requested_mb_per_sec"],
        measures=[
            ("sent_records", "sum"),
            ("sent_records_sec", "min"),
            ("sent_mb_sec", "sum"),
            ("latency_ms_p99", "mean"),
            ("latency_ms_p99", "stdev"),
            ("latency_ms_max", "max"),
        ],
        shown=["test_id", "duration_sec"],
        before="replication_factor = 3",
        after="workers >= 2",
    )


def top_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten configurations by assured throughput for each cluster size."""
    return configurations.top_configurations(
        load_snapshot(spark, data_dir).producer_configs
    )


def configuration_sweet_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sustained configurations on the Pareto frontier of load and tail latency, per cluster size."""
    return configurations.find_pareto_frontier(
        load_snapshot(spark, data_dir).producer_configs
    ).select(
        *configurations.get_configuration_keys(),
        "brokers",
        "latency_ms_p99_mean",
        "rivals_beaten",
    )


def parameter_grid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate producers and consumers by all their parameters, and assign chart grid positions using `GRID_KEYS`.

    `jobs.grid.report_grid` takes any parameters as keys and filters, and writes the tables and chart points.
    """
    snapshot = load_snapshot(spark, data_dir)
    snapshot.keep("streams")
    producers_df = derive(snapshot.producers, role="'producer'")
    consumers_df = derive(snapshot.consumers, role="'consumer'")
    workers_df = parameters.with_parameters(
        producers_df.unionByName(consumers_df, allowMissingColumns=True), snapshot.specs
    )
    configs_df = parameters.aggregate_by_configuration(
        workers_df, GRID_MEASURES, per=["role"]
    )
    configs_df = derive(
        configs_df, **{column: f"texts['{name}']" for column, name in GRID_KEYS.items()}
    )
    configs_df = materialize(configs_df.drop("numbers", "texts"))
    positions_df = charts.assign_grid_positions(
        configs_df,
        charts.ChartLayout(*([column] for column in GRID_KEYS)),
        per=["role"],
    )
    return skew_join(configs_df, positions_df, ["role", *GRID_KEYS]).select(
        "role",
        *workers.STREAM_KEY,
        "workers",
        "requested_mb_per_sec",
        *positions_df.columns[1:],
        *(f"{column}_{statistic}" for column, statistic in GRID_MEASURES),
    )


def pooled_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles over all records of each configuration, alongside mean per-producer percentiles."""
    producers_df = load_snapshot(spark, data_dir).producers
    return pooled_latency.estimate_pooled_percentiles(
        producers_df, configurations.get_configuration_keys()
    )


def chart_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and colour of every series in the chart grid."""
    return charts.build_facets(load_snapshot(spark, data_dir).producer_configs).drop(
        "brokers_type_numeric"
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled latency series of each chart, omitting `EXCLUDED_CHART_CONFIGS`."""
    configs_df = load_snapshot(spark, data_dir).producer_configs
    return charts.build_series(configs_df, excluded=EXCLUDED_CHART_CONFIGS).drop(
        "brokers_type_numeric"
    )


def chart_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each chart's title from the cluster setup that its configurations share and its grid position."""
    return charts.build_titles(load_snapshot(spark, data_dir).producer_configs)


def chart_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the throughput values at which a chart series has more than one point."""
    return charts.find_duplicate_points(
        load_snapshot(spark, data_dir).producer_configs
    ).drop("brokers_type_numeric")


def chart_axis_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chart's throughput axis ticks, snapping the nearest tick to each series' highest tested load."""
    return charts.compute_axis_ticks(load_snapshot(spark, data_dir).producer_configs)
