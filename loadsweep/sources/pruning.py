"""Pushdown filters that let a scan skip data irrelevant to a small batch, regardless of table size.

A join scans both sides in full. Literal values and ranges are instead pushed down to the Parquet reader, which checks
them against Bloom filters and file and page statistics. These filters are optimizations and never change a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.functions import clock

RowFilter = Callable[[DataFrame], DataFrame]

MAX_LISTED_VALUES = 1000
MAX_KEY_RANGES = 32
MAX_TIME_RANGES = 32

# Number of equal-width buckets between the minimum and maximum key, used to find gaps between keys.
_GRID_CELLS = 4096


def everything(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged (the no-op `RowFilter`)."""
    return rows


def _split_at_largest_gaps(
    starts: Sequence[int], ends: Sequence[int], max_groups: int
) -> list[tuple[int, int]]:
    """Split sorted intervals into groups at the largest gaps, and return each group's first and last index."""
    gap_indices = [i for i in range(1, len(starts)) if starts[i] > ends[i - 1]]
    split_indices = sorted(
        sorted(gap_indices, key=lambda i: ends[i - 1] - starts[i])[: max_groups - 1]
    )
    return [
        (first, stop - 1)
        for first, stop in pairwise([0, *split_indices, len(starts)] if starts else [])
    ]


def _sql_literal_expr(value_expr: str, is_string: bool) -> str:
    """Build an expression that formats a value as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"concat('CAST(X\\'', hex({value_expr}), '\\' AS STRING)')"
        if is_string
        else f"string({value_expr})"
    )


def _build_key_range_predicate(keys: DataFrame, column: str, is_string: bool) -> str:
    """Build a predicate covering the values of `column` with a few ranges, so an old outlier key gets its own range."""
    non_null_keys = keys.filter(f"{column} IS NOT NULL")
    convert_fn = "hex" if is_string else "double"
    position = f"double({column})"
    low, high = non_null_keys.selectExpr(
        f"{convert_fn}(min({column}))", f"{convert_fn}(max({column}))"
    ).first()
    if is_string:
        # Bucket strings by the first bits after their common prefix.
        prefix_len = len(commonprefix([low, high]))
        position = f"double(conv(rpad(substr(hex({column}), {prefix_len + 1}), 12, '0'), 16, 10))"
        low, high = (
            int(bound[prefix_len:].ljust(12, "0")[:12], 16) for bound in (low, high)
        )
    bucketed = derive(
        non_null_keys,
        _cell=f"coalesce(width_bucket({position}, {low}D, {high}D, {_GRID_CELLS}), 0)",
    )
    bounds = {
        agg_fn: _sql_literal_expr(f"{agg_fn}({column})", is_string)
        for agg_fn in ("min", "max")
    }
    buckets, min_keys, max_keys = zip(
        *sorted(aggregate_by(bucketed, ["_cell"], **bounds).collect())
    )
    groups = _split_at_largest_gaps(
        buckets, [bucket + 1 for bucket in buckets], MAX_KEY_RANGES
    )
    return " OR ".join(
        f"{column} >= {min_keys[first]} AND {column} <= {max_keys[last]}"
        for first, last in groups
    )


def build_key_filter(keys: DataFrame, max_listed: int = MAX_LISTED_VALUES) -> RowFilter:
    """Build a filter for rows that match a row of `keys` on all its columns. The first must be an integer or string.

    Up to `max_listed` distinct values of that column are pushed down as an IN list. Beyond that, ranges are used.
    """
    first_col = keys.columns[0]
    is_string = isinstance(keys.schema[first_col].dataType, StringType)
    key_rows = (
        keys.select(first_col)
        .distinct()
        .limit(max_listed + 1)
        .selectExpr(_sql_literal_expr(first_col, is_string))
        .collect()
    )
    literals = [value or "NULL" for (value,) in key_rows]
    if len(literals) > max_listed:
        predicate = f"{_build_key_range_predicate(keys, first_col, is_string)} OR {first_col} IS NULL"
    else:
        predicate = (
            f"{first_col} IN ({', '.join(literals) or 'NULL'})"
            + f" OR {first_col} IS NULL" * ("NULL" in literals)
        )
        if keys.columns == [first_col]:
            return lambda rows: rows.filter(predicate)
    return lambda rows: skew_join(
        rows.filter(predicate), keys.distinct(), keys.columns, "left_semi"
    )


def build_time_range_predicate(
    intervals: Iterable[tuple[int, int]],
    period_sec: int,
    max_ranges: int = MAX_TIME_RANGES,
) -> str:
    """Build a predicate on `ts` covering all intervals, given as inclusive indices of `period_sec`-second periods.

    The intervals are merged into at most `max_ranges` ranges, split at the largest gaps.
    """
    ordered = sorted(intervals)
    starts = [first for first, _ in ordered]
    ends = list(accumulate((last + 1 for _, last in ordered), max))
    predicates = [
        f"ts >= timestamp_seconds({starts[first] * period_sec}) AND ts < timestamp_seconds({ends[last] * period_sec})"
        for first, last in _split_at_largest_gaps(starts, ends, max_ranges)
    ]
    return " OR ".join(predicates) or "false"


def around(intervals: DataFrame, start: str, end: str) -> RowFilter:
    """Build a filter for a superset of the rows with `ts` in `intervals`. Collects one row per hour to the driver."""
    hours = intervals.selectExpr(
        f"{clock.period_index(start, clock.HOUR)} AS first_hour",
        f"{clock.period_index(end, clock.HOUR)} AS last_hour",
    )
    ranges = aggregate_by(
        hours.filter("first_hour <= last_hour"),
        ["first_hour"],
        last_hour="max(last_hour)",
    ).collect()
    predicate = build_time_range_predicate(ranges, clock.HOUR)
    return lambda rows: rows.filter(predicate)
