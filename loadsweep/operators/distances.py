"""Exact distances between two weighted distributions, for groups of any size.

Both distances are derived from the gap between the two cumulative distribution functions (CDFs). The CDFs are computed
as running totals over ordered blocks, so no task has to hold an entire group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.operators.ordering import with_running_totals
from loadsweep.session import materialize


def _gap(old_cumulative: str, new_cumulative: str) -> str:
    return f"abs(double({old_cumulative}) / _old_total - double({new_cumulative}) / _new_total)"


def compute_distribution_distances(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    old_weight: str,
    new_weight: str,
) -> DataFrame:
    """Compare the distributions of `value_column` weighted by `old_weight` and by `new_weight`, per group.

    * `max_gap` is the Kolmogorov-Smirnov distance, from 0 to 1, and `max_gap_at` is the smallest value where it occurs.
    * `mean_move` is the earth mover's distance: the mean absolute change across quantiles.
    * `mean_shift` is the change in the mean. It equals `mean_move` if no quantile decreased.

    Weights are integers; null or negative weights count as 0. Rows with a null value are excluded. Null is a valid
    group key, and groups with zero total weight on either side are omitted.
    """
    if not group_keys:
        raise ValueError("give at least one column to group by")
    weight_columns = {"_old": old_weight, "_new": new_weight}
    weight_sums = {
        side: f"sum(cast(greatest({weight}, 0) AS decimal(20, 0)))"
        for side, weight in weight_columns.items()
    }
    valid_rows = df.filter(
        f"{value_column} IS NOT NULL AND ({old_weight} > 0 OR {new_weight} > 0)"
    )
    histogram = materialize(
        aggregate_by(valid_rows, [*group_keys, value_column], **weight_sums)
    )
    totals = aggregate_by(
        histogram,
        group_keys,
        **{f"{side}_total": f"double(sum({side}))" for side in weight_columns},
    )
    running_totals = with_running_totals(
        histogram, group_keys, [value_column], list(weight_columns)
    )
    cdf_gaps = derive(
        skew_join(
            running_totals,
            totals.filter("_old_total > 0 AND _new_total > 0"),
            group_keys,
        ),
        _gap=_gap("_old_so_far", "_new_so_far"),
        _gap_below=_gap("_old_so_far - _old", "_new_so_far - _new"),
    )
    return aggregate_by(
        cdf_gaps,
        group_keys,
        max_gap="max(_gap)",
        max_gap_at=f"min(struct(-_gap, {value_column})).{value_column}",
        # Compute the area between the CDFs using summation by parts, which avoids looking up the next row's value.
        mean_move=f"sum({value_column} * (_gap_below - _gap))",
        mean_shift=f"sum({value_column} * (double(_new) / _new_total - double(_old) / _old_total))",
    )
