"""Queries for test planning: specs, plans, client settings and new clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsweep.analysis import Analysis
from loadsweep.plans import capacity, clients, specs, sweep
from loadsweep.sources.tables import Tables


def spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sweep spec's validity, first validation error (if any) and grid size.

    `sources.folders.read_spec_files` reads specs from JSON files instead.
    """
    return specs.build_validation_report(Analysis.of(spark, data_dir).specs)


def sweep_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tests of all valid sweeps, numbered in control loop execution order.

    `jobs.sweeps.plan_sweeps` writes the plan and lists the rejected specs.
    """
    return Analysis.of(spark, data_dir).plan.select(*sweep.PLAN_COLUMNS)


def plan_load_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates, record counts and worker count used to submit each planned test."""
    return sweep.load_params(Analysis.of(spark, data_dir).plan)


def plan_topic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each planned test's topic names, which allow logs to be traced back to the test's options."""
    return sweep.topic_names(Analysis.of(spark, data_dir).plan)


def plan_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per worker of each planned test, with its role and consumer group."""
    return sweep.workers(Analysis.of(spark, data_dir).plan)


def depletion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the unthrottled load that depletes burst credits before each test, for sweeps with depletion enabled."""
    analysis = Analysis.of(spark, data_dir)
    return sweep.depletion_plan(analysis.specs, analysis.depletion_settings)


def replication_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate storage volume and tolerated broker failures per sweep and replication factor."""
    analysis = Analysis.of(spark, data_dir)
    return sweep.replication_cost(analysis.plan, analysis.clusters)


def client_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the producer and consumer settings of all valid sweeps into one row per setting."""
    return clients.parse_client_properties(Analysis.of(spark, data_dir).specs)


def client_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client option's security protocol and its consumer settings without encryption."""
    return clients.get_security_settings(Analysis.of(spark, data_dir).specs)


def stack_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stack name that encodes each requested cluster's properties."""
    return capacity.stack_names(Tables(spark, data_dir)["cluster_requests"])


def capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each requested cluster's maximum throughput and suggest six loads to test."""
    return capacity.estimate_capacity(Tables(spark, data_dir)["cluster_requests"])


def throughput_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten throughput steps for each requested cluster."""
    return capacity.build_throughput_steps(Tables(spark, data_dir)["cluster_requests"])
