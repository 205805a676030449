"""Sessionize a worker's error lines into bursts, so that a spike of errors is reported as one incident.

Lines are bucketed into time slices as long as the session gap, so all lines in a slice belong to one burst. Each slice
is pre-aggregated to a few rows before any shuffle, and only its two endpoints go through Spark's session windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock, lines
from loadsweep.functions.line_sets import block_index, count_lines, collect_line_set
from loadsweep.functions.text import contains

GAP_SECONDS = 30

_SLICE_KEY = ["log_stream", "slice_no"]
_BOUNDARY_AGGREGATES = {"first_line": "min(first_line)", "last_ts": "max(last_ts)"}


def error_lines(log_lines: DataFrame) -> DataFrame:
    """Keep lines that report a timeout or an error. Exclude final summary records, which only report error counts."""
    is_error = f"{contains('message', lines.TIMEOUT_TEXT)} OR {contains('message', lines.ERROR_TEXT)}"
    return log_lines.filter(f"({is_error}) AND NOT startswith(message, '{{')")


def aggregate_error_slices(
    log_lines: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Aggregate errors per stream, time slice and line-number block into a line bitmap, first line and last timestamp.

    Results for disjoint or overlapping parts of a log can safely be unioned.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    sliced = derive(
        error_lines(log_lines),
        slice_no=clock.period_index("ts", gap_seconds),
        block=block_index("line_no"),
    )
    return aggregate_by(
        sliced,
        [*_SLICE_KEY, "block"],
        seen=collect_line_set("line_no"),
        first_line="min(struct(ts, line_no, log_group, message))",
        last_ts="max(ts)",
    )


def merge_slices(slices: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge slices into bursts: maximal runs of a stream's error lines with no gap longer than `gap_seconds`."""
    blocks = aggregate_by(
        slices, [*_SLICE_KEY, "block"], seen="bit_or(seen)", **_BOUNDARY_AGGREGATES
    )
    slice_counts = aggregate_by(
        blocks, _SLICE_KEY, line_count=count_lines("seen"), **_BOUNDARY_AGGREGATES
    )
    endpoints = slice_counts.selectExpr(
        "log_stream",
        "first_line",
        "stack(2, first_line.ts, line_count, last_ts, 0L) AS (ts, n)",
    )
    return aggregate_by(
        endpoints,
        ["log_stream", F.session_window("ts", f"{gap_seconds} seconds")],
        start_ts="min(ts)",
        end_ts="max(ts)",
        line_count="sum(n)",
        log_group="min(first_line).log_group",
        first_message="min(first_line).message",
    ).drop("session_window")


def error_bursts(log_lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Find all error bursts in a complete log in one batch. Duplicate lines are counted once."""
    return merge_slices(aggregate_error_slices(log_lines, gap_seconds), gap_seconds)


def merge_into_incidents(
    bursts: DataFrame, job_attempts: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Merge bursts across each job's workers into incidents where they overlap or are at most `gap_seconds` apart.

    `stream_share` is the fraction of the job's streams affected, including retries. A value near 1 implicates the
    cluster, and near 0 the worker that wrote `first_stream`. Bursts from streams with no matching job are dropped.
    """
    distinct_streams = (
        job_attempts.filter("log_stream IS NOT NULL")
        .select("job_id", "log_stream")
        .distinct()
    )
    streams = derive(
        distinct_streams, job_streams="count(*) OVER (PARTITION BY job_id)"
    )
    # Use a dynamic session gap: the burst's duration plus `gap_seconds`.
    session_gap_seconds = F.expr(
        f"{clock.micros_between('start_ts', 'end_ts')} * 0.000001BD + {gap_seconds}"
    )
    joined = derive(
        bursts.join(streams, "log_stream"),
        opening="struct(start_ts, log_stream, first_message)",
    )
    return aggregate_by(
        joined,
        [
            "job_id",
            F.session_window("start_ts", F.make_interval(secs=session_gap_seconds)),
        ],
        start_ts="min(start_ts)",
        end_ts="max(end_ts)",
        streams="count(DISTINCT log_stream)",
        stream_share="count(DISTINCT log_stream) / max(job_streams)",
        line_count="sum(line_count)",
        first_stream="min(opening).log_stream",
        first_message="min(opening).first_message",
    ).drop("session_window")
