"""Queries on the control loop: test results, stop conditions, progress and credit depletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsweep.analysis import Analysis
from loadsweep.operators import (
    bursts,
    control_loop,
    depletion,
    failures,
    job_results,
    resource_usage,
)
from loadsweep.queries.snapshot import load_snapshot
from loadsweep.sources.tables import Tables


def online_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether all producers of each test have reported and, if so, their total throughput and errors.

    `jobs.sweeps.track_sweeps` writes this table; a later run updates the incomplete results.
    """
    return job_results.select_online_results(
        Analysis.of(spark, data_dir).measured_tests
    )


def skip_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each sweep's stop condition after every completed test.

    `jobs.sweeps.track_sweeps` writes the decisions and reports invalid conditions.
    """
    return control_loop.get_skip_decisions(Analysis.of(spark, data_dir).decided_tests)


def invalid_stop_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sweeps whose stop condition cannot be evaluated, with the number of tests left undecided."""
    return control_loop.find_invalid_conditions(
        Analysis.of(spark, data_dir).decided_tests
    )


def sweep_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each planned test: executed, skipped after saturation, or pending.

    `jobs.sweeps.track_sweeps` writes this table, along with the underlying plan, results and decisions.
    """
    return control_loop.build_progress_report(Analysis.of(spark, data_dir).progress)


def sweep_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the test from which each stopped sweep must resume, and the amount of remaining work."""
    return control_loop.resume_points(Analysis.of(spark, data_dir).progress)


def failed_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first worker to fail, its failure time and its last output for each test with a worker failure.

    `jobs.sweeps.track_sweeps` writes this table.
    """
    tables = Tables(spark, data_dir)
    return failures.build_failure_report(
        tables["test_jobs"],
        tables["job_attempts"],
        tables["executions"],
        tables["log_lines"],
    )


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each job's error bursts across workers into incidents, with the share of workers affected.

    `jobs.operations.archive_logs` writes this table.
    """
    tables = Tables(spark, data_dir)
    return bursts.merge_into_incidents(
        bursts.error_bursts(tables["log_lines"]), tables["job_attempts"]
    )


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate grace periods for worker summary records by alerts, false positives and wait time.

    `jobs.sweeps.track_sweeps` writes this table.
    """
    return Analysis.of(spark, data_dir).grace_tradeoff()


def sweep_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sweep's test time, credit depletion time, idle time, CPU hours and peak fleet size.

    `jobs.sweeps.track_sweeps` writes this table.
    """
    tables = Tables(spark, data_dir)
    return resource_usage.compute_sweep_usage(
        tables["executions"], tables["test_jobs"], tables["job_attempts"]
    )


def depletion_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute cluster throughput and broker imbalance during burst credit depletion."""
    analysis = Analysis.of(spark, data_dir)
    analysis.keep("depletion_jobs")
    return depletion.compute_poll_metrics(
        analysis.depletion_jobs, analysis.depletion_readings
    )


def depletion_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each credit depletion as succeeded, aborted or timed out."""
    analysis = Analysis.of(spark, data_dir)
    analysis.keep("depletion_jobs")
    jobs = depletion.with_thresholds(
        analysis.depletion_jobs, analysis.depletion_settings
    )
    return depletion.classify_outcomes(jobs, analysis.depletion_readings)


def burst_credit_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's burst credit drain rate and the projected time until the first broker runs out.

    `jobs.sweeps.track_depletions` writes this table.
    """
    return Analysis.of(spark, data_dir).credit_drain()


def saturation_or_straggler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total and slowest-producer throughput with each test's target, and report which fell short."""
    return job_results.classify_saturation_or_straggler(
        Analysis.of(spark, data_dir).measured_tests
    )


def throughput_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-minute throughput timeline for each test from its producers' progress lines."""
    tables = Tables(spark, data_dir)
    return job_results.throughput_timeline(
        tables["test_jobs"], tables["job_attempts"], tables["log_lines"]
    )


def progress_broker_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each progress line to its cluster's latest broker state, with a five-minute tolerance.

    `jobs.sweeps.study_latency` writes this table and takes the tolerance as an argument.
    """
    return Analysis.of(spark, data_dir).progress_with_brokers()


def consumer_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each consumer group in each test consumed as much as the producers sent."""
    analysis = load_snapshot(spark, data_dir)
    analysis.keep("streams")
    return job_results.consumer_group_balance(
        analysis.tables["test_jobs"],
        analysis.tables["job_attempts"],
        analysis.producers,
        analysis.consumers,
    )
