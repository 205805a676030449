"""Queries on archived result files whose logs and plans are no longer available."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loadsweep.analysis import HISTORY_ORIGINS, Analysis
from loadsweep.operators import flavors, result_files
from loadsweep.sources.tables import Tables


def flavor_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived result files into one typed row per parseable test.

    `jobs.archives.report_campaign_folders` loads a directory of these files and reports rejected records.
    """
    return Analysis.of(spark, data_dir).archived_results


def flavor_results_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived files and array elements that fail to load, with their rejection reasons."""
    return result_files.get_rejected_records(Tables(spark, data_dir)["result_files"])


def result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and mean of throughput, median latency and tail latency per result file.

    `jobs.archives.summarize_results` writes one JSON document per file.
    """
    return result_files.summary(Analysis.of(spark, data_dir).archived_results)


def result_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build latency and efficiency chart points for archived tests, with settings inferred from their numbers.

    `jobs.archives.summarize_results` writes this table.
    """
    return result_files.chart_points(Analysis.of(spark, data_dir).archived_results)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one report line per archived test."""
    return result_files.report_lines(Analysis.of(spark, data_dir).archived_results)


def flavor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nominal configuration, throughput, latency and scaling efficiency per campaign and flavor.

    `jobs.archives.compare_flavors` writes this table, along with the throughput and scaling chart tables.
    """
    return Analysis.of(spark, data_dir).campaign_comparison


def flavor_scaling_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flavor's speedup over the next smaller flavor tested in the same campaign."""
    return flavors.scaling_insights(Analysis.of(spark, data_dir).campaign_comparison)


def flavor_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's best flavor and its latency characteristics.

    `jobs.archives.compare_flavors` writes these as one nested document per campaign.
    """
    return flavors.build_recommendations(
        Analysis.of(spark, data_dir).campaign_comparison
    )


def flavor_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one report line per campaign and flavor."""
    return flavors.format_report_lines(Analysis.of(spark, data_dir).campaign_comparison)


def flavor_summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each campaign's performance limit summary as one JSON document."""
    documents = flavors.build_summary_documents(
        Analysis.of(spark, data_dir).campaign_comparison
    )
    return documents.selectExpr(
        "campaign_id", "to_json(struct(* EXCEPT (campaign_id))) AS document"
    )


def results_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the results from worker files, container logs and archives into one history table.

    `jobs.archives.load_history` writes this table one origin at a time.
    """
    history_dfs = map(Analysis.of(spark, data_dir).history, HISTORY_ORIGINS)
    return reduce(lambda acc, df: acc.unionByName(df), history_dfs)
