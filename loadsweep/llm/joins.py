"""Join an operator's results back to the input DataFrame without column name collisions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsweep.frames import broadcast_if_small
from loadsweep.session import apply_tuning_defaults


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring their case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_as_struct(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join `lookup_df` to `df` with null-safe equality. `join_keys` maps lookup columns to expressions on `df`.

    The matched row is added as a single struct column to avoid name collisions. Return the joined DataFrame and the
    name of that column. Adaptive query execution handles skewed keys.
    """
    apply_tuning_defaults(df.sparkSession)
    struct_col = unique_column_name(df, "_match")
    right_df = lookup_df.select(F.struct("*").alias(struct_col))
    condition = reduce(
        and_,
        (expr.eqNullSafe(F.col(struct_col)[key]) for key, expr in join_keys.items()),
    )
    return df.join(right_df, condition, how), struct_col


def join_summary_as_struct(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Apply `join_as_struct` to a summary table that is usually tiny, such as one row per source.

    If its measured size is small enough, the table is broadcast to avoid shuffling `df`.
    """
    return join_as_struct(df, broadcast_if_small(summary_df), join_keys, how)
