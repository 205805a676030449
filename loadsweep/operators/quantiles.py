"""Exact weighted quantiles for groups of any size.

Values are aggregated into a histogram and range-partitioned into blocks. Block weights, one small row each, identify
the block containing each target rank, and only those blocks are sorted. No task has to hold an entire group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsweep.frames import skew_join, aggregate_by
from loadsweep.operators.ordering import compute_block_offsets, assign_range_blocks


def _reaches_quantile(cumulative_weight: str, quantile: Fraction) -> str:
    """Build a predicate that the weight is positive and at least `quantile` of the group total, without rounding."""
    return f"({cumulative_weight} > 0 AND {cumulative_weight} * {quantile.denominator} >= total_weight * {quantile.numerator})"


def compute_weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's `total_weight` and, per quantile, the smallest value whose cumulative weight reaches it.

    `weight_col` holds integer frequency weights. Rows with a null value or a null or non-positive weight are
    excluded. Values may be of any orderable type. Quantiles are interpreted as exact decimals; 0 gives the minimum
    and 1 the maximum. Null keys form their own group, and groups with no weight are omitted.
    """
    exact_quantiles = {
        name: Fraction(str(quantile)) for name, quantile in quantiles.items()
    }
    if not exact_quantiles or not all(
        0 <= quantile <= 1 for quantile in exact_quantiles.values()
    ):
        raise ValueError("give at least one share, each from 0 to 1")
    valid_rows = df.filter(f"{value_col} IS NOT NULL AND {weight_col} > 0")
    histogram = aggregate_by(
        valid_rows,
        [*group_cols, value_col],
        _weight=f"sum(cast({weight_col} AS decimal(20, 0)))",
    )
    blocks = assign_range_blocks(histogram, group_cols, [value_col])
    offsets = compute_block_offsets(blocks, group_cols, "_block", "sum(_weight)")
    block_weights = offsets.withColumn(
        "total_weight", F.sum("block_rows").over(Window.partitionBy(*group_cols))
    )
    contains_target_rank = " OR ".join(
        f"{_reaches_quantile('(rows_before + block_rows)', quantile)} AND NOT {_reaches_quantile('rows_before', quantile)}"
        for quantile in exact_quantiles.values()
    )
    cumulative_weight = F.col("rows_before") + F.sum("_weight").over(
        Window.partitionBy(*group_cols, "_block").orderBy(value_col)
    )
    ranked = skew_join(
        blocks, block_weights.filter(contains_target_rank), [*group_cols, "_block"]
    ).withColumn("_so_far", cumulative_weight)
    quantile_exprs = {
        name: f"min({value_col}) FILTER (WHERE {_reaches_quantile('_so_far', quantile)})"
        for name, quantile in exact_quantiles.items()
    }
    return aggregate_by(
        ranked, group_cols, total_weight="max(total_weight)", **quantile_exprs
    ).filter("total_weight IS NOT NULL")
