"""Queries on local runs: plans, log files and flavor comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsweep.analysis import Analysis
from loadsweep.frames import derive
from loadsweep.jobs.local_runs import export_suites
from loadsweep.operators import flavors, result_files, worker_files
from loadsweep.plans import local
from loadsweep.session import materialize, new_work_folder
from loadsweep.sources import folders
from loadsweep.sources.tables import Tables


def local_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered tests of each local run, using defaults for options that its spec omits.

    `jobs.local_runs.plan_local_runs` writes the plan and lists the rejected specs.
    """
    return Analysis.of(spark, data_dir).local_plan


def local_spec_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local runs whose spec produces no plan, each with its first validation error."""
    return local.rejected_specs(Analysis.of(spark, data_dir).local_specs)


def local_load_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate, counts, timeout and topic that the local runner uses to start each test."""
    return local.load_params(Analysis.of(spark, data_dir).local_plan)


def plan_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for planned local tests that would overload the load generator host or need more brokers."""
    return local.check_feasibility(Analysis.of(spark, data_dir).local_specs)


def producer_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first and last report from each producer log file."""
    return worker_files.parse_producer_metrics(Tables(spark, data_dir)["log_files"])


def consumer_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rate and duration from each consumer log file."""
    return worker_files.parse_consumer_metrics(Tables(spark, data_dir)["log_files"])


def local_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per local test, based on each producer's first report.

    `jobs.local_runs.process_results_folder` does this for a directory of files and writes JSON.
    """
    return Analysis.of(spark, data_dir).local_results


def local_results_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per local test, based on each producer's final report, which covers the whole test.

    `jobs.local_runs.process_results_folder` exposes this option as `pick`.
    """
    return worker_files.local_results(Tables(spark, data_dir)["log_files"], pick="last")


def job_log_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per test for container runs.

    `jobs.local_runs.process_results_folder` does this for a directory of files when `containers` is set.
    """
    return Analysis.of(spark, data_dir).job_log_results


def local_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build latency-versus-throughput curves for local runs by consumer groups, with each test's efficiency.

    `jobs.local_runs.chart_local_runs` writes this table.
    """
    analysis = Analysis.of(spark, data_dir)
    return worker_files.chart_points(analysis.local_results, analysis.local_specs)


def flavor_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput, latency and scaling per suite, using the raw log files of each cluster size.

    `jobs.local_runs.report_suite_folders` does this for flavor directories and writes results and summaries as
    JSON.
    """
    analysis = Analysis.of(spark, data_dir)
    latest_runs = flavors.get_latest_runs(analysis.tables["local_runs"])
    return flavors.build_suite_report(
        flavors.compare_suites(latest_runs, analysis.local_results)
    )


def suite_results_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each suite's results as one JSON file per flavor, then read the files back and compare the flavors.

    Files are written to a new work directory; `jobs.local_runs.report_suites` takes an output path instead.
    """
    analysis = Analysis.of(spark, data_dir)
    latest_runs = flavors.get_latest_runs(analysis.tables["local_runs"])
    export_dir = export_suites(
        latest_runs, analysis.local_results, new_work_folder(spark, "suites")
    )
    suite_id_expr = "bigint(substring_index(campaign_id, '/', -1))"
    exported_files = materialize(
        derive(folders.read_result_files(spark, export_dir), campaign_id=suite_id_expr)
    )
    flavor_metrics = derive(
        flavors.compare_campaigns(result_files.load(exported_files)),
        suite_id="campaign_id",
        file_name=f"concat(flavor, '{result_files.FILE_SUFFIX}')",
    )
    return (
        flavor_metrics.join(exported_files, ["campaign_id", "file_name"])
        .join(latest_runs, ["suite_id", "flavor"])
        .select(
            "suite_id",
            "flavor",
            "run_id",
            "file_name",
            "content",
            "total_tests",
            "max_throughput",
            "avg_throughput",
            "avg_p50_latency",
            "avg_p99_latency",
            "scaling_efficiency_pct",
        )
    )


def missing_worker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log files of local runs with the plan, returning missing, unparsed and unexpected files."""
    analysis = Analysis.of(spark, data_dir)
    planned_workers = local.expand_workers(analysis.local_plan)
    return worker_files.reconcile(
        planned_workers, analysis.tables["local_runs"], analysis.tables["log_files"]
    )
