"""As-of join: match each row to the latest sample at or before its timestamp, or to the next or nearest sample.

A sample is valid from its timestamp until the next sample in its series. The next sample is found within sorted
blocks, with one small row per block carried across block boundaries. Rows are then joined to the validity intervals
by time bucket. Both steps distribute a skewed key across the cluster, and only the samples are sorted.
A forward join mirrors the intervals, and a nearest join ends them at the midpoints between adjacent samples.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.frames import derive
from loadsweep.functions import clock
from loadsweep.operators.intervals import join_intervals
from loadsweep.operators.ordering import with_previous_row

# Validity intervals per direction: a sort order that makes the relevant neighbor the previous row, then inclusive start
# and end offsets from the sample in microseconds. `_gap` is the time to that neighbor, or null if there is none.
_SPANS_BY_DIRECTION = {
    "backward": [("-unix_micros(ts)", "0", "least(_gap - 1, _reach)")],
    "forward": [("unix_micros(ts)", "-least(_gap - 1, _reach)", "0")],
    "nearest": [
        ("-unix_micros(ts)", "0", "least(_gap - 1, _gap div 2, _reach)"),
        ("unix_micros(ts)", "-least((_gap - 1) div 2, _reach)", "-1"),
    ],
}
_UNBOUNDED_TOLERANCE_SECONDS = 10_000 * 366 * clock.DAY


def join_as_of(
    df: DataFrame,
    samples: DataFrame,
    key: str,
    series_keys: Sequence[str] = (),
    tolerance_seconds: float | None = None,
    how: str = "left",
    bucket_seconds: int = clock.MINUTE,
    direction: str = "backward",
    gather_as: str | None = None,
) -> DataFrame:
    """Join each row to the latest sample for its `key` at or before its `ts`, adding the sample time as `sample_ts`.

    Set `direction` to `forward` for the earliest sample at or after `ts`, or to `nearest` for the closer of the two,
    with ties going to the earlier sample. Samples more than `tolerance_seconds` away do not match.

    `series_keys` splits a key's samples into series, e.g. by broker, and each row matches one sample per series.
    Samples with the same series and timestamp are deduplicated, keeping the one whose other columns sort first. Null
    keys and timestamps never match; `how` is `left` to keep unmatched rows, or `inner`. The two sides must not share
    columns other than `key` and `ts`. Set `bucket_seconds` close to the typical sampling interval.

    With `gather_as`, a row's samples are collected into that column as an array of structs ordered by series, instead
    of repeating the row per series. All samples for one key and bucket must then fit in a single row.
    """
    if direction not in _SPANS_BY_DIRECTION:
        raise ValueError(
            f"unknown direction {direction!r}; choose from {', '.join(_SPANS_BY_DIRECTION)}"
        )
    value_columns = [
        column for column in samples.columns if column not in (key, *series_keys, "ts")
    ]
    if conflicting_columns := {*series_keys, *value_columns, "sample_ts"} & set(
        df.columns
    ):
        raise ValueError(
            f"both sides have the columns {', '.join(sorted(conflicting_columns))}"
        )
    tolerance_micros = round(
        (
            _UNBOUNDED_TOLERANCE_SECONDS
            if tolerance_seconds is None
            else tolerance_seconds
        )
        * clock.MICROS_PER_SECOND
    )
    valid_samples = samples.filter(f"{key} IS NOT NULL AND ts IS NOT NULL")

    def build_intervals(
        order_expr: str, start_offset: str, end_offset: str
    ) -> DataFrame:
        lagged = with_previous_row(
            derive(valid_samples, _order=order_expr),
            [key, *series_keys],
            ["_order", *value_columns],
            ["ts"],
        )
        return derive(
            lagged,
            _gap=f"abs({clock.micros_between('ts', 'previous.ts')})",
            _reach=f"{tolerance_micros}L",
        ).selectExpr(
            key,
            *series_keys,
            "ts AS sample_ts",
            *value_columns,
            f"timestamp_micros(unix_micros(ts) + {start_offset}) AS _from",
            f"timestamp_micros(unix_micros(ts) + {end_offset} + 1) AS _until",
        )

    intervals = reduce(
        lambda left, right: left.union(right),
        (build_intervals(*spec) for spec in _SPANS_BY_DIRECTION[direction]),
    )
    max_interval_seconds = (tolerance_micros + 1) / clock.MICROS_PER_SECOND
    joined = join_intervals(
        df,
        intervals,
        key,
        "_from",
        "_until",
        bucket_seconds,
        how,
        longest_seconds=max_interval_seconds,
        gather_as=gather_as,
    )
    if not gather_as:
        return joined.drop("_from", "_until")
    return joined.withColumn(
        gather_as,
        F.transform(gather_as, lambda interval: interval.dropFields("_from", "_until")),
    )
