"""Queries on broker metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsweep.analysis import Analysis
from loadsweep.operators import brokers
from loadsweep.sources.tables import Tables


def cluster_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput, imbalance, CPU and replication health per cluster and minute.

    `jobs.operations.build_dashboards` writes this table.
    """
    return brokers.cluster_dashboard(Tables(spark, data_dir)["broker_metrics"])


def broker_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput, burst balances, traffic shaping, CPU and partition count per broker and minute.

    `jobs.operations.build_dashboards` writes this table.
    """
    return brokers.broker_dashboard(Tables(spark, data_dir)["broker_metrics"])


def cluster_peak_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's peak and latest five-minute ingress, including late-arriving samples."""
    return brokers.compute_peak_ingress(Tables(spark, data_dir)["broker_metrics"])


def broker_skew_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time intervals in which ingress was skewed across a cluster's brokers."""
    return brokers.find_skew_episodes(Tables(spark, data_dir)["broker_metrics"])


def broker_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each metric per cluster, as a baseline for later tests."""
    return brokers.compute_metric_quantiles(Tables(spark, data_dir)["broker_metrics"])


def broker_load_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingress, CPU, burst balance, traffic shaping and under-replication during each test."""
    return Analysis.of(spark, data_dir).broker_load
