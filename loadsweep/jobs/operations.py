"""Maintenance jobs for the test harness's operational data: logs, worker output and dashboards."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from loadsweep.analysis import Analysis
from loadsweep.operators import (
    brokers,
    bursts,
    console,
    load_latency,
    log_store,
    post_mortem,
    retention,
)
from loadsweep.session import materialize
from loadsweep.sources.log_archive import LogArchive
from loadsweep.sources.output import OutputWriter
from loadsweep.sources.tables import Tables

logger = logging.getLogger(__name__)


def archive_log_lines(tables: Tables, path: str) -> LogArchive:
    """Overwrite the archive at `path` with the deduplicated log lines."""
    archive = LogArchive(tables.spark, path)
    archive.write(
        tables["log_lines"],
        replacing=archive.folders,
        distinct=log_store.distinct_lines,
    )
    return archive


def archive_logs(
    tables: Tables, output_dir: str, gap_seconds: int = bursts.GAP_SECONDS
) -> None:
    """Archive deduplicated log lines, partitioned by day and sorted, and list their streams, topics and error bursts.

    Other jobs accept the `lines` folder as their --archive. If `job_attempts` is available, each job's bursts are
    also merged into incidents.
    """
    writer = OutputWriter(output_dir)
    lines_df = archive_log_lines(tables, writer.path("lines")).read()
    writer.table("stream_index", log_store.stream_index(lines_df))
    writer.table("topics", log_store.find_used_topics(lines_df))
    bursts_df = writer.table("error_bursts", bursts.error_bursts(lines_df, gap_seconds))
    if "job_attempts" in tables:
        writer.table(
            "error_incidents",
            bursts.merge_into_incidents(bursts_df, tables["job_attempts"], gap_seconds),
        )


def bundle_logs(
    tables: Tables,
    output_dir: str,
    chosen: str = post_mortem.ENDED_ABNORMALLY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Bundle the complete raw logs of sweeps that ended abnormally, and write and return their daily sizes.

    `chosen` may be any SQL predicate on the execution details. Only the archive's day partitions for those
    executions are read. If there is no archive, one is first created in the output folder.
    """
    writer = OutputWriter(output_dir)
    archive = tables.archive or archive_log_lines(tables, writer.path("lines"))
    details_df = materialize(Analysis(tables, as_of).details.filter(chosen))
    bundles_df = writer.table(
        "bundles", post_mortem.build_log_bundles(archive, details_df)
    )
    daily_summary_df = post_mortem.summarize_bundles_by_day(
        bundles_df, details_df, tables["test_jobs"], tables["job_attempts"]
    )
    return writer.table("bundle_days", daily_summary_df)


def expire_logs(
    tables: Tables,
    output_dir: str,
    as_of: datetime | None = None,
    test_days: int = retention.TEST_OUTPUT_RETENTION_DAYS,
    other_days: int = retention.DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Delete expired lines from an archive, compact its small files, and report per log group.

    Log groups referenced by a stack are retained for `test_days`, all others for `other_days`. Only day partitions
    that lose some lines or span several folders are rewritten, and all changes are committed atomically. No files
    are deleted: `superseded_folders` lists the folders the archive no longer uses, for its owner to clean up.
    """
    archive = tables.archive
    writer = OutputWriter(output_dir)
    if not archive or not archive.version:
        raise ValueError("name an existing archive to expire lines from")
    policy = retention.RetentionPolicy.of(
        tables["stacks"], as_of or datetime.now(timezone.utc), test_days, other_days
    )
    line_counts_df = materialize(
        policy.tally(archive.line_counts(apart_on=policy.cut_days()), weight="lines")
    )
    report_df = writer.table(
        "retention", retention.build_retention_report(line_counts_df)
    )
    retained_fraction_by_day = retention.find_affected_days(line_counts_df)
    if stale_folders := {
        *archive.folders_of(retained_fraction_by_day),
        *archive.fragments(),
    }:
        retained_fractions = {
            folder: retained_fraction_by_day.get(folder.day, 1)
            for folder in stale_folders
        }
        archive.thin_out(
            policy.unexpired,
            retained_fractions,
            retention.count_retained_lines(line_counts_df),
        )
    if superseded := archive.superseded_folders():
        logger.warning(
            "%d folders can be expired, listed in %s",
            len(superseded),
            writer.path("superseded_folders"),
        )
    writer.text(
        "superseded_folders",
        tables.spark.createDataFrame(zip(superseded), "folder string"),
        "folder",
    )
    return report_df


def scrub_output(
    tables: Tables, output_dir: str, marker_interval: int = console.MARKER_INTERVAL
) -> None:
    """Write sorted worker output with repeated timeouts suppressed, and the summary records as JSON lines."""
    writer = OutputWriter(output_dir)
    raw_df = tables["console_lines"]
    writer.table(
        "scrubbed_lines",
        console.suppress_timeout_lines(raw_df, marker_interval).orderBy(
            "worker_id", "line_no"
        ),
    )
    writer.text("summary_records", console.summary_records(raw_df), "record_json")
    writer.table("frequent_errors", console.frequent_errors(raw_df))


def build_dashboards(tables: Tables, output_dir: str) -> None:
    """Write per-minute cluster and broker time series, load skew episodes and metric quantiles.

    If logs and stacks are available, also write each cluster's load and latency over sliding windows.
    """
    writer = OutputWriter(output_dir)
    samples_df = tables["broker_metrics"]
    writer.table("cluster_series", brokers.cluster_dashboard(samples_df))
    writer.table("broker_series", brokers.broker_dashboard(samples_df))
    writer.table("skew_episodes", brokers.find_skew_episodes(samples_df))
    writer.table("metric_quantiles", brokers.compute_metric_quantiles(samples_df))
    if "stacks" in tables and (tables.archive or "log_lines" in tables):
        writer.table(
            "load_and_latency",
            load_latency.load_and_latency(
                samples_df, tables["log_lines"], tables["stacks"]
            ),
        )
