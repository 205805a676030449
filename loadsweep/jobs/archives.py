"""Jobs for archived result files and for the history table that consolidates results from all origins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadsweep.analysis import HISTORY_ORIGINS, Analysis
from loadsweep.operators import flavors, result_files
from loadsweep.sources import folders
from loadsweep.sources.output import OutputWriter
from loadsweep.sources.tables import Tables


def summarize_results(results_df: DataFrame, output_dir: str) -> None:
    """From loaded results, write a summary document per file, and a chart point and a report line per test."""
    writer = OutputWriter(output_dir)
    writer.json("file_summaries", result_files.summary(results_df))
    writer.table("chart_points", result_files.chart_points(results_df))
    writer.table("report_lines", result_files.report_lines(results_df))


def compare_flavors(
    results_df: DataFrame, output_dir: str, baseline_mb: float = flavors.BASELINE_MB
) -> None:
    """From loaded results, write the flavor comparison, its two chart tables and a summary per campaign."""
    writer = OutputWriter(output_dir)
    comparison_df = writer.table(
        "comparison", flavors.compare_campaigns(results_df, baseline_mb)
    )
    chart_keys = [*result_files.ARCHIVE_KEY, "size_factor"]
    writer.table(
        "throughput_chart",
        comparison_df.filter("charted").select(
            *chart_keys, "max_throughput", "avg_throughput"
        ),
    )
    writer.table(
        "scaling_chart",
        comparison_df.select(*chart_keys, "avg_throughput", "scaling_efficiency_pct"),
    )
    writer.json("campaign_summaries", flavors.build_summary_documents(comparison_df))


def report_campaigns(
    files_df: DataFrame, output_dir: str, baseline_mb: float = flavors.BASELINE_MB
) -> None:
    """Load result files, quarantine unreadable records, then summarize the results and compare flavors."""
    writer = OutputWriter(output_dir)
    writer.set_aside("rejected_results", result_files.get_rejected_records(files_df))
    results_df = writer.table("loaded_results", result_files.load(files_df))
    summarize_results(results_df, output_dir)
    compare_flavors(results_df, output_dir, baseline_mb)


def report_campaign_folders(
    spark: SparkSession,
    results_dir: str,
    output_dir: str,
    baseline_mb: float = flavors.BASELINE_MB,
) -> None:
    """Summarise and compare folders of `FLAVOR-results.json` files."""
    report_campaigns(
        folders.read_result_files(spark, results_dir), output_dir, baseline_mb
    )


def load_history(
    tables: Tables, output_dir: str, origins: Sequence[str] = HISTORY_ORIGINS
) -> None:
    """Load results into one history table, partitioned by origin. Reloading an origin overwrites its partition."""
    analysis = Analysis(tables)
    writer = OutputWriter(output_dir)
    for origin in origins:
        writer.partition("history", "origin", origin, analysis.history(origin))
