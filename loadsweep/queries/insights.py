"""Queries across all finished tests: throughput limits, effects of settings, regressions and forecasts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loadsweep.analysis import Analysis
from loadsweep.jobs.sweeps import propose_sweeps
from loadsweep.operators import bottlenecks, exact_latency, facts, models, subtotals
from loadsweep.session import new_work_folder
from loadsweep.sources.tables import Tables

FORECAST_START = datetime(2025, 10, 1, tzinfo=timezone.utc)


def load_test_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of finished tests, with their plan columns, cluster properties and results."""
    return Analysis.of(spark, data_dir).facts


def max_sustainable_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest load that each throughput series sustained before its cluster first saturated."""
    return facts.sustainable_throughput(Analysis.of(spark, data_dir).facts)


def follow_up_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a ready-to-submit spec per throughput series that narrows or extends the search for its limit.

    Runs `jobs.sweeps.propose_sweeps` in a new work directory to validate the specs and write them as documents.
    """
    return propose_sweeps(Tables(spark, data_dir), new_work_folder(spark, "follow-ups"))


def saturation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up saturation rates by broker type, broker count and replication, with subtotals and a grand total."""
    return subtotals.compute_saturation_rollup(Analysis.of(spark, data_dir).facts)


def saturation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute saturation rates by replication, acks and consumer groups, both overall and per broker type."""
    return subtotals.compute_saturation_by_factor(Analysis.of(spark, data_dir).facts)


def exact_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact record-level latency percentiles per test and overall, alongside the mean reported percentiles."""
    analysis = Analysis.of(spark, data_dir)
    return exact_latency.compute_percentiles_per_test(
        analysis.latency_histograms, analysis.reported_latencies
    )


def tail_latency_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each producer's share of the records above the test's exact p99 with its share of all records.

    `jobs.sweeps.study_latency` writes this table.
    """
    return exact_latency.tail_sources(Analysis.of(spark, data_dir).latency_histograms)


def latency_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in the record latency distribution between consecutive load steps of a series.

    `jobs.sweeps.study_latency` writes this table.
    """
    analysis = Analysis.of(spark, data_dir)
    return exact_latency.compute_load_step_shifts(
        analysis.latency_histograms, analysis.facts
    )


def broker_size_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sustainable throughput per broker across broker sizes, at the same replication and consumer load."""
    return facts.compute_broker_size_scaling(Analysis.of(spark, data_dir).facts)


def cluster_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the smallest tested cluster that sustains each of four target loads, per workload."""
    return facts.recommend_cluster_sizes(Analysis.of(spark, data_dir).facts)


def setting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effects of acks, batch size, partitions and consumer groups on latency and throughput."""
    return facts.compute_setting_effects(Analysis.of(spark, data_dir).facts)


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test with its previous run on the same stack."""
    return facts.compare_with_previous_runs(Analysis.of(spark, data_dir).facts)


def latency_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential latency-versus-load curve to each throughput series."""
    return models.fit_latency_curves(Analysis.of(spark, data_dir).facts)


def cluster_latency_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stack's latency relative to other stacks, controlling for workload."""
    return models.estimate_stack_latency_effects(Analysis.of(spark, data_dir).facts)


def saturation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the saturation probability of tests from `FORECAST_START` onward, training on earlier tests."""
    train_df, holdout_df = models.split_by_time(
        Analysis.of(spark, data_dir).facts, FORECAST_START
    )
    return models.forecast_saturation(train_df, holdout_df).select(
        "job_id", "saturated", "probability"
    )


def latency_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the p99 latency of unsaturated tests from `FORECAST_START` onward, training on earlier ones."""
    train_df, holdout_df = models.split_by_time(
        models.healthy_tests(Analysis.of(spark, data_dir).facts), FORECAST_START
    )
    return models.forecast_latency(train_df, holdout_df).select(
        "job_id", "latency_ms_p99", "predicted_ms"
    )


def pending_test_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the saturation probability and p99 latency of each pending test."""
    analysis = Analysis.of(spark, data_dir)
    analysis.keep("measured_tests")
    return models.forecast_pending(analysis.facts, analysis.progress, analysis.clusters)


def bottleneck_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each saturated test with its broker symptom group and likely bottleneck resource."""
    analysis = Analysis.of(spark, data_dir)
    return bottlenecks.diagnose(analysis.facts, analysis.broker_load)


def bottleneck_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each broker type hit each bottleneck, and at what load per broker."""
    return bottlenecks.summarize_diagnoses(bottleneck_diagnosis(spark, data_dir))
