"""Enrich progress lines with point-in-time broker metrics to help explain latency spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive
from loadsweep.functions.numbers import bytes_to_mb
from loadsweep.operators.as_of import join_as_of
from loadsweep.operators.brokers import BYTES_IN, filter_valid_samples
from loadsweep.operators.job_results import get_producer_streams, parse_progress_reports

MAX_SAMPLE_AGE_SECONDS = 300

_CPU_IDLE = "CpuIdle"


def progress_with_brokers(
    test_jobs: DataFrame,
    job_attempts: DataFrame,
    cluster_names: DataFrame,
    log_lines: DataFrame,
    broker_metrics: DataFrame,
    max_age_seconds: float = MAX_SAMPLE_AGE_SECONDS,
) -> DataFrame:
    """Join each test's deduplicated progress lines to the latest ingress and idle CPU of its cluster's brokers.

    A broker is included if it has a sample at most `max_age_seconds` older than the line, regardless of ingestion time.
    The busiest broker has the lowest idle CPU, with ties broken by lowest id. Lines without samples are kept.
    """
    clusters = test_jobs.join(cluster_names, "execution_id", "left").select(
        "job_id", "cluster_name"
    )
    streams = get_producer_streams(test_jobs, job_attempts).join(clusters, "job_id")
    report_columns = [
        "job_id",
        "log_stream",
        "line_no",
        "ts",
        "mb_per_sec",
        "latency_ms_avg",
    ]
    reports = (
        parse_progress_reports(log_lines)
        .join(streams, "log_stream")
        .select(*report_columns, "cluster_name")
        .distinct()
    )
    samples = filter_valid_samples(broker_metrics, [BYTES_IN, _CPU_IDLE]).drop(
        "ingested_at"
    )
    # Keep one row per line. Fanning out per broker and metric would need another sort and shuffle to regroup.
    joined = join_as_of(
        reports,
        samples,
        "cluster_name",
        ["broker_id", "metric"],
        max_age_seconds,
        gather_as="taken",
    )
    ingress_samples, idle_samples = (
        f"filter(taken, sample -> sample.metric = '{metric}')"
        for metric in (BYTES_IN, _CPU_IDLE)
    )
    busiest = f"array_min(transform({idle_samples}, sample -> struct(sample.value, sample.broker_id)))"
    bytes_in = f"aggregate({ingress_samples}, double(NULL), (total, sample) -> coalesce(total, 0D) + sample.value)"
    return derive(joined, busiest=busiest).selectExpr(
        *report_columns,
        "bigint(size(array_distinct(taken.broker_id))) AS brokers",
        "array_max(taken.sample_ts) AS sample_ts",
        f"{bytes_to_mb(bytes_in)} AS broker_mb_in",
        "busiest.value AS cpu_idle_min",
        "busiest.broker_id AS busiest_broker",
    )
