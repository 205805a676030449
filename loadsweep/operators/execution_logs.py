"""Assign lines from the log store to their executions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive
from loadsweep.functions import clock, lines
from loadsweep.operators.intervals import join_intervals
from loadsweep.sources.pruning import around, build_key_filter

_BUCKET_SECONDS = 6 * clock.HOUR


def filter_relevant_lines(log_lines: DataFrame) -> DataFrame:
    """Keep commands, final reports and consumer metrics, without deduplicating."""
    relevant = log_lines.filter(lines.is_relevant("message"))
    return relevant.select("log_group", "log_stream", "line_no", "ts", "message")


def _get_time_ranges(details: DataFrame) -> DataFrame:
    return details.selectExpr(
        "execution_id",
        "log_group",
        f"{clock.period_start('start_ts', 1)} AS from_ts",
        f"{clock.add_seconds(clock.period_start('end_ts', 1), 1)} AS to_ts",
    )


def prefilter_by_executions(
    log_lines: DataFrame, selected_details: DataFrame
) -> DataFrame:
    """Filter the log store to the log groups and hours of the selected executions.

    Unlike a join, literal filters are pushed down to the scan, which can then skip nearly all files.
    """
    log_group_filter = build_key_filter(
        selected_details.select("log_group").filter("log_group IS NOT NULL")
    )
    return around(selected_details, "start_ts", "end_ts")(log_group_filter(log_lines))


def assign_to_executions(
    log_lines: DataFrame, details: DataFrame, broadcast_bytes: int = 0
) -> DataFrame:
    """Replace each line's `log_group` with the `execution_id` of every execution matching its group and timestamp.

    Timestamps are compared in whole seconds, with inclusive bounds. See `join_intervals` for `broadcast_bytes`.
    """
    assigned = join_intervals(
        log_lines,
        _get_time_ranges(details),
        "log_group",
        "from_ts",
        "to_ts",
        _BUCKET_SECONDS,
        broadcast_bytes=broadcast_bytes,
    )
    return assigned.drop("log_group", "from_ts", "to_ts")


def extract_execution_lines(log_lines: DataFrame, details: DataFrame) -> DataFrame:
    """Return the relevant lines of each execution, deduplicated."""
    assigned = assign_to_executions(filter_relevant_lines(log_lines), details)
    return assigned.select(
        "execution_id", "log_stream", "line_no", "ts", "message"
    ).distinct()


def get_first_lines(
    log_lines: DataFrame, details: DataFrame, limit: int = 10000
) -> DataFrame:
    """Return the first `limit` relevant lines of each execution, flagged as `truncated` if there are more.

    For limits below the threshold in `session.TUNING_DEFAULTS`, each task applies the limit before the shuffle.
    """
    sort_columns = ["ts", "log_stream", "line_no"]
    deduplicated = (
        assign_to_executions(filter_relevant_lines(log_lines), details)
        .select("execution_id", *sort_columns)
        .distinct()
    )
    # Keeping one extra line is enough to detect truncation, and bounds the size of the count window.
    ranked = derive(
        deduplicated,
        line_rank=f"row_number() OVER (PARTITION BY execution_id ORDER BY {', '.join(sort_columns)})",
    )
    first_lines = ranked.filter(f"line_rank <= {limit + 1}")
    flagged = derive(
        first_lines, truncated=f"count(*) OVER (PARTITION BY execution_id) > {limit}"
    )
    return flagged.filter(f"line_rank <= {limit}").select(
        "execution_id", "line_rank", "log_stream", "line_no", "ts", "truncated"
    )
