"""Broker ingress and producer latency per cluster and sliding window.

The transformations accept both batch and streaming DataFrames, so the streaming and batch tables share the same code.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock
from loadsweep.functions.numbers import bytes_to_mb
from loadsweep.operators.brokers import BYTES_IN, filter_valid_samples
from loadsweep.operators.job_results import parse_progress_reports

WINDOW_SECONDS = 5 * clock.MINUTE
SLIDE_SECONDS = clock.MINUTE

IS_LATE = clock.is_late("ts", "ingested_at")

# To limit skew, high-volume log streams are distributed across tasks in chunks of this many lines.
_CHUNK_LINES = 4096

# Partial aggregates computed per (window, broker) or (window, log group).
PARTIAL_AGGREGATES = {
    "peak": "max(value)",
    "records": "try_sum(records)",
    "total_latency_ms": "sum(records * latency_ms_avg)",
    "latency_ms_max": "max(latency_ms_max)",
}


def get_on_time_ingress(broker_metrics: DataFrame) -> DataFrame:
    """Return valid bytes-in samples, excluding late arrivals."""
    samples = filter_valid_samples(broker_metrics.filter(f"NOT {IS_LATE}"), [BYTES_IN])
    return samples.select("ts", "cluster_name", "broker_id", "value")


def get_on_time_reports(log_lines: DataFrame) -> DataFrame:
    """Return progress reports, excluding late arrivals."""
    return parse_progress_reports(log_lines.filter(f"NOT {IS_LATE}")).drop("mb_per_sec")


def _repartition_reports(reports: DataFrame, grid_seconds: int) -> DataFrame:
    """Select the report columns needed for windowing and repartition by log group, hour and chunk.

    Deduplication shuffles a group's lines across all tasks, each of which would then emit its own partial aggregate
    for every window: up to one row per line and window. Timestamps are floored to the grid of window boundaries, which
    preserves window membership and compresses well.
    """
    projected = derive(
        reports,
        ts=clock.period_start("ts", grid_seconds),
        chunk=f"line_no div {_CHUNK_LINES}",
    ).select("log_group", "ts", "chunk", "records", "latency_ms_avg", "latency_ms_max")
    return projected.repartition(
        "log_group", F.expr(clock.period_index("ts", clock.HOUR)), "chunk"
    ).drop("chunk")


def compute_window_partials(
    ingress: DataFrame,
    reports: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Compute `PARTIAL_AGGREGATES` per `window` for each broker and each log group, counting duplicates once.

    Aggregation precedes the join to clusters, so a log group shared by many clusters is aggregated only once.
    """
    deduplicated = reports.dropDuplicates(["log_stream", "line_no", "ts"])
    combined = ingress.unionByName(
        _repartition_reports(deduplicated, gcd(window_seconds, slide_seconds)),
        allowMissingColumns=True,
    )
    window = F.window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds")
    return aggregate_by(
        combined,
        [window, "cluster_name", "broker_id", "log_group"],
        **PARTIAL_AGGREGATES,
    )


def merge_partials_by_cluster(partials: DataFrame, stacks: DataFrame) -> DataFrame:
    """Merge `compute_window_partials` output into one row per cluster and window.

    The input must include all partial aggregates for the windows being merged.
    """
    clusters = stacks.select("log_group", "cluster_name").distinct()
    report_partials = partials.drop("cluster_name").join(clusters, "log_group")
    combined = (
        partials.filter("broker_id IS NOT NULL")
        .unionByName(report_partials)
        .withColumn("window_start", F.col("window.start"))
    )
    return aggregate_by(
        combined,
        ["cluster_name", "window_start"],
        brokers="count(broker_id)",
        mb_in=bytes_to_mb("sum(peak)"),
        records_sent="coalesce(try_sum(records), 0)",
        latency_ms_avg="try_divide(sum(total_latency_ms), try_sum(records))",
        latency_ms_max="max(latency_ms_max)",
    )


def load_and_latency(
    broker_metrics: DataFrame,
    log_lines: DataFrame,
    stacks: DataFrame,
    **window_options: int,
) -> DataFrame:
    """Compute load and latency for all windows in batch. `window_options` are passed to `compute_window_partials`."""
    return merge_partials_by_cluster(
        compute_window_partials(
            get_on_time_ingress(broker_metrics),
            get_on_time_reports(log_lines),
            **window_options,
        ),
        stacks,
    )
