"""Bucketed range join between timestamped rows and the intervals that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.frames import broadcast_if_small, derive, skew_join, aggregate_by
from loadsweep.functions.clock import period_index

NUM_SLOTS = 4096


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    bucket_seconds: int,
    how: str = "inner",
    broadcast_bytes: int = 0,
    longest_seconds: float | None = None,
    gather_as: str | None = None,
) -> DataFrame:
    """Join each point to the intervals with the same `key` where `start <= ts < end`.

    Joining on the key alone would compare every point of a hot key with all its intervals in a
    single task. Adding a time bucket to the join key distributes skewed keys across the cluster.
    Bucket indexes wrap modulo `NUM_SLOTS`, so an interval of any length is replicated at most
    that many times. Set `bucket_seconds` close to the typical interval length.
    If `how` is `left`, unmatched points are retained.

    If `broadcast_bytes` is set, the exploded intervals are sized first and broadcast if they fit, so the points
    are not shuffled. If `longest_seconds`, an upper bound on interval length, is at most `NUM_SLOTS - 1` buckets,
    bucket indexes do not wrap.

    If `gather_as` is set, the result has one row per point, with its matching intervals collected into that column
    as a sorted array of structs. All intervals for a key and bucket must then fit in a single row.
    """
    first_bucket = period_index(start, bucket_seconds)
    last_bucket = period_index(end, bucket_seconds)
    exploded_intervals = intervals.filter(f"{start} < {end}").selectExpr(
        "*",
        f"explode(sequence({first_bucket}, least({last_bucket}, {first_bucket} + {NUM_SLOTS - 1}))) AS _slot",
    )
    wrap_buckets = (
        longest_seconds is None or longest_seconds > (NUM_SLOTS - 1) * bucket_seconds
    )

    def bucket_to_slot(bucket: str) -> str:
        return f"pmod({bucket}, {NUM_SLOTS})" if wrap_buckets else bucket

    bucketed_points = derive(
        points, _slot=bucket_to_slot(period_index("ts", bucket_seconds))
    )
    bucketed_intervals = derive(exploded_intervals, _slot=bucket_to_slot("_slot"))
    if gather_as:
        collect_expr = f"sort_array(collect_list(struct({', '.join(name for name in intervals.columns if name != key)})))"
        bucketed_intervals = aggregate_by(
            bucketed_intervals.filter(f"{key} IS NOT NULL"),
            [key, "_slot"],
            _near=collect_expr,
        )
    if broadcast_bytes:
        bucketed_intervals = broadcast_if_small(bucketed_intervals, broadcast_bytes)
    if gather_as:
        filter_expr = f"filter(coalesce(_near, array()), span -> ts >= span.{start} AND ts < span.{end})"
        joined = derive(
            skew_join(bucketed_points, bucketed_intervals, [key, "_slot"], how),
            **{gather_as: filter_expr},
        ).drop("_slot", "_near")
        return joined if how == "left" else joined.filter(f"size({gather_as}) > 0")
    bucketed_intervals = bucketed_intervals.withColumnsRenamed(
        {key: "_span_key", "_slot": "_span_slot"}
    )
    join_condition = F.expr(
        f"{key} = _span_key AND _slot = _span_slot AND ts >= {start} AND ts < {end}"
    )
    return bucketed_points.join(bucketed_intervals, join_condition, how).drop(
        "_slot", "_span_slot", "_span_key"
    )
