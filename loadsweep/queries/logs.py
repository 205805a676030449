"""Queries on the log store and on raw worker output."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loadsweep.jobs import operations
from loadsweep.operators import console, log_store
from loadsweep.queries.snapshot import SNAPSHOT_TIME
from loadsweep.session import new_work_folder
from loadsweep.sources.tables import Tables

EXPIRY_TIMES = (SNAPSHOT_TIME, datetime(2026, 8, 4, 4, tzinfo=timezone.utc))


def log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the log archive index, with each stream's size, gaps, and first and last line.

    `jobs.operations.archive_logs` writes the archive itself, in reading order, along with this index.
    """
    return log_store.stream_index(Tables(spark, data_dir)["log_lines"])


def sweep_post_mortem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw log volume per interrupted sweep and day, and how much came from workers outside the sweep.

    Runs `jobs.operations.bundle_logs` in a new work directory to archive all lines and write the bundles.
    """
    return operations.bundle_logs(
        Tables(spark, data_dir), new_work_folder(spark, "bundles"), as_of=SNAPSHOT_TIME
    )


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two retention passes on a new archive of all lines, and report what each deletes and retains per log group.

    `jobs.operations.expire_logs` runs a single retention pass on any archive.
    """
    work_dir = new_work_folder(spark, "retention")
    tables = Tables(
        spark,
        data_dir,
        archive=operations.archive_log_lines(
            Tables(spark, data_dir), f"{work_dir}/lines"
        ),
    )
    first_pass, second_pass = (
        operations.expire_logs(tables, f"{work_dir}/{as_of:%Y%m%d}", as_of)
        for as_of in EXPIRY_TIMES
    )
    return first_pass.union(second_pass)


def topic_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topics that workers used, distinguishing those deleted by the cleanup step from unrelated topics."""
    return log_store.find_used_topics(Tables(spark, data_dir)["log_lines"])


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of interval latencies per log group."""
    return log_store.compute_latency_quantiles(Tables(spark, data_dir)["log_lines"])


def distinct_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct worker and topic counts, per month and overall."""
    return log_store.estimate_distinct_workers(Tables(spark, data_dir)["log_lines"])


def worker_output_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter producer timeout lines out of worker output, emitting a marker after every 100,000 suppressed lines.

    `jobs.operations.scrub_output` takes the interval as an argument and writes the lines in order.
    """
    return console.suppress_timeout_lines(Tables(spark, data_dir)["console_lines"])


def worker_summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each worker's final JSON summary record, with its last line and its timeout, error and warning counts.

    `jobs.operations.scrub_output` writes these records as JSON Lines.
    """
    return console.summary_records(Tables(spark, data_dir)["console_lines"])


def frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent error and timeout messages in worker output."""
    return console.frequent_errors(Tables(spark, data_dir)["console_lines"])
