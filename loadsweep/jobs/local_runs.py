"""Jobs for planning local runs and processing their log folders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loadsweep.analysis import Analysis
from loadsweep.frames import derive
from loadsweep.operators import flavors, result_files, worker_files
from loadsweep.plans import local
from loadsweep.session import materialize
from loadsweep.sources import folders
from loadsweep.sources.output import OutputWriter
from loadsweep.sources.tables import Tables

logger = logging.getLogger(__name__)


def plan_local_runs(tables: Tables, output_dir: str) -> None:
    """Validate each local run's spec, and write the test plan, load parameters and warnings for the valid ones."""
    analysis = Analysis(tables)
    writer = OutputWriter(output_dir)
    writer.set_aside("rejected_specs", local.rejected_specs(analysis.local_specs))
    plan_df = writer.table("plan", analysis.local_plan)
    writer.table("load_params", local.load_params(plan_df))
    writer.table("feasibility", local.check_feasibility(analysis.local_specs))


def chart_local_runs(tables: Tables, output_dir: str, pick: str = "first") -> None:
    """Reconcile local results with their plans, write the chart points and list mismatched files."""
    analysis = Analysis(tables)
    writer = OutputWriter(output_dir)
    results_df = worker_files.local_results(tables["log_files"], pick)
    writer.table(
        "chart_points", worker_files.chart_points(results_df, analysis.local_specs)
    )
    planned_workers_df = local.expand_workers(analysis.local_plan)
    writer.set_aside(
        "file_problems",
        worker_files.reconcile(
            planned_workers_df, tables["local_runs"], tables["log_files"]
        ),
    )


def process_log_files(
    log_files_df: DataFrame,
    output_dir: str,
    pick: str = "first",
    containers: bool = False,
) -> bool:
    """Write a results file and a summary per run, and a report line and a chart point per test.

    A run's results are one JSON array, `processed_results/RUN-results.json`, which `report-campaigns` reads.
    `pick` selects each producer's `first` or `last` report; `containers` reads job logs instead of
    producer and consumer files. If there are no results, nothing is written and False is returned.
    """
    writer = OutputWriter(output_dir)
    parsed_df = (
        worker_files.job_log_results(log_files_df)
        if containers
        else worker_files.local_results(log_files_df, pick)
    )
    results_df = materialize(parsed_df.orderBy(*worker_files.TEST_KEY))
    unreadable_df = worker_files.unreadable_files(log_files_df)
    if results_df.isEmpty():
        logger.warning(
            "No test results found, so nothing is written; %d files are empty or unreadable",
            unreadable_df.count(),
        )
        return False
    writer.set_aside("unreadable_files", unreadable_df, by=None)
    documents_df = result_files.to_json_documents(results_df)
    writer.files(
        "processed_results",
        derive(documents_df, path=f"concat(run_id, '{result_files.FILE_SUFFIX}')"),
    )
    writer.text("report", result_files.report_lines(results_df, keys=()), "report_line")
    writer.json("summaries", result_files.summary(results_df, ["run_id"]))
    writer.table("chart_points", worker_files.build_unplanned_chart_points(results_df))
    return True


def process_results_folder(
    spark: SparkSession,
    results_dir: str,
    output_dir: str,
    pick: str = "first",
    containers: bool = False,
) -> bool:
    """Process a folder of worker logs into one row per test."""
    return process_log_files(
        folders.read_log_files(spark, results_dir), output_dir, pick, containers
    )


def export_suites(runs_df: DataFrame, results_df: DataFrame, output_dir: str) -> str:
    """Write the counted runs' results as `flavor_results/SUITE/FLAVOR-results.json`, and return that folder.

    `report-campaigns` reads it as it is, and takes each suite for a campaign.
    """
    writer = OutputWriter(output_dir)
    documents_df = runs_df.join(result_files.to_json_documents(results_df), "run_id")
    path_expr = f"concat_ws('/', nullif(string(suite_id), ''), concat(flavor, '{result_files.FILE_SUFFIX}'))"
    writer.files("flavor_results", derive(documents_df, path=path_expr))
    return writer.path("flavor_results")


def report_suites(
    local_runs_df: DataFrame,
    log_files_df: DataFrame,
    output_dir: str,
    pick: str = "first",
    baseline_mb: float = flavors.BASELINE_MB,
) -> None:
    """Write each flavor's processed results, the flavor comparison, and a summary document per suite.

    Only the latest run of each flavor is used, and flavors without results are skipped.
    """
    writer = OutputWriter(output_dir)
    latest_runs_df = materialize(flavors.get_latest_runs(local_runs_df))
    results_df = materialize(worker_files.local_results(log_files_df, pick))
    writer.set_aside(
        "skipped_flavors",
        latest_runs_df.join(
            results_df.select("run_id").distinct(), "run_id", "left_anti"
        ),
        by="flavor",
    )
    export_suites(latest_runs_df, results_df, output_dir)
    comparison_df = materialize(
        flavors.compare_suites(latest_runs_df, results_df, baseline_mb)
    )
    writer.table("comparison", flavors.build_suite_report(comparison_df))
    writer.json("summaries", flavors.build_summary_documents(comparison_df, "suite_id"))


def report_suite_folders(
    spark: SparkSession,
    results_dir: str,
    output_dir: str,
    pick: str = "first",
    baseline_mb: float = flavors.BASELINE_MB,
) -> None:
    """Compare cluster sizes using the worker logs in `SUITE/FLAVOR` folders."""
    log_files_df = folders.read_log_files(spark, results_dir)
    report_suites(
        folders.get_flavor_runs(log_files_df),
        log_files_df,
        output_dir,
        pick,
        baseline_mb,
    )
