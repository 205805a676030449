"""Queries that replay a full input table through a live table in a new work directory and return its final state."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from loadsweep.analysis import Analysis
from loadsweep.jobs.sweeps import refresh_producers
from loadsweep.queries.snapshot import SNAPSHOT_TIME
from loadsweep.session import new_work_folder
from loadsweep.sources.tables import Tables
from loadsweep.streaming.broker_windows import BrokerSkewAlerts, ClusterThroughput
from loadsweep.streaming.control_loop import (
    CompletedTests,
    DepletionWatch,
    SaturationAlerts,
)
from loadsweep.streaming.live_table import Watcher
from loadsweep.streaming.load_latency import LoadAndLatency
from loadsweep.streaming.log_ingest import LogIngest
from loadsweep.streaming.overdue import OverdueTests
from loadsweep.streaming.workers import (
    ErrorBursts,
    LocalResults,
    ProducerStats,
    ScrubCounters,
)

_Table = TypeVar("_Table", bound=Watcher)


def _new(kind: type[_Table], spark: SparkSession, data_dir: str) -> _Table:
    return kind(Analysis.of(spark, data_dir), new_work_folder(spark, kind.__name__))


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log feed into a table exactly once, and report late and empty lines per day."""
    return _new(LogIngest, spark, data_dir).catch_up()


def stream_scrub_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each worker's latest line and running counts of timeouts, errors and warnings."""
    return _new(ScrubCounters, spark, data_dir).catch_up()


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each worker's error lines into bursts with gaps of at most 30 seconds, including all late data."""
    return _new(ErrorBursts, spark, data_dir).catch_up()


def stream_load_and_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's five-minute ingress alongside its producer-reported latency, once per minute."""
    return _new(LoadAndLatency, spark, data_dir).catch_up(end_of_feed=True)


def stream_cluster_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's ingress in five-minute windows, dropping late-arriving samples."""
    return _new(ClusterThroughput, spark, data_dir).catch_up(end_of_feed=True)


def stream_broker_skew_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each minute in which the throughput spread across brokers exceeded 0.75 MB/s."""
    return _new(BrokerSkewAlerts, spark, data_dir).catch_up(end_of_feed=True)


def stream_depletion_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each credit depletion exceeded its threshold, along with its end time and outcome."""
    return _new(DepletionWatch, spark, data_dir).catch_up(end_of_feed=True)


def stream_test_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each test's result became complete, flagging tests with late or missing records."""
    return _new(CompletedTests, spark, data_dir).catch_up()


def stream_overdue_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each finished test still missing producer reports when the log feed passed the test's deadline."""
    return _new(OverdueTests, spark, data_dir).catch_up()


def stream_saturation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each completed test that meets its sweep's stop condition."""
    return _new(SaturationAlerts, spark, data_dir).catch_up()


def stream_local_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per local test, updated as log files are added or modified."""
    return _new(LocalResults, spark, data_dir).catch_up()


def producer_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer table after incrementally merging in the log lines, one quarter at a time."""
    return refresh_producers(
        Tables(spark, data_dir), new_work_folder(spark, "producers"), SNAPSHOT_TIME
    ).select(
        *ProducerStats.keys,
        "test_id",
        "sent_mb_sec",
        "latency_ms_p50",
        "latency_ms_p99",
        "start_ts",
        "end_ts",
    )
