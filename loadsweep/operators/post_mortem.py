"""Bundle the complete raw logs of selected sweeps for failure analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive, aggregate_by
from loadsweep.operators.execution_logs import assign_to_executions
from loadsweep.sources.log_archive import LogArchive

ENDED_ABNORMALLY = "status IN ('FAILED', 'ABORTED', 'TIMED_OUT')"

# The other side of the join holds full days of raw logs, which justifies a higher broadcast threshold than usual.
_BROADCAST_BYTES = 64 * 1024 * 1024
_COUNT_COLUMNS = ("line_count", "stream_count", "message_bytes", "foreign_lines")


def build_log_bundles(archive: LogArchive, execution_details: DataFrame) -> DataFrame:
    """Return all archived lines in each execution's log group and time range, sorted by execution, stream and time.

    Only the days these executions span are read. A line that matches overlapping executions is returned once for each.
    """
    lines = assign_to_executions(
        archive.during(execution_details, "start_ts", "end_ts"),
        execution_details,
        _BROADCAST_BYTES,
    )
    order_cols = ["execution_id", "log_stream", "ts", "line_no"]
    return lines.select(*order_cols, "message", "ingested_at", "log_day").orderBy(
        *order_cols
    )


def summarize_bundles_by_day(
    bundles: DataFrame,
    execution_details: DataFrame,
    test_jobs: DataFrame,
    job_attempts: DataFrame,
) -> DataFrame:
    """Summarize bundle sizes by UTC day. `foreign_lines` counts lines not written by the execution's own workers.

    An execution with an empty bundle gets a single row with zero counts and a null day.
    """
    stream_key = ["execution_id", "log_stream"]
    stream_stats = aggregate_by(
        bundles,
        [*stream_key, "log_day"],
        lines="count(*)",
        size="sum(octet_length(message))",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    jobs = test_jobs.join(execution_details, "execution_id", "left_semi")
    worker_streams = derive(
        jobs.join(job_attempts, "job_id").select(*stream_key).distinct(), is_own="true"
    )
    daily_stats = aggregate_by(
        stream_stats.join(worker_streams, stream_key, "left"),
        ["execution_id", "log_day"],
        line_count="sum(lines)",
        stream_count="count(*)",
        message_bytes="sum(size)",
        foreign_lines="sum(lines) FILTER (WHERE is_own IS NULL)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
    )
    return (
        execution_details.select("execution_id")
        .join(daily_stats, "execution_id", "left")
        .fillna(0, _COUNT_COLUMNS)
    )
