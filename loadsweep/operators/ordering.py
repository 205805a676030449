"""Row numbers, ranks, lag values and running totals within groups that may be too large for one task.

A window function sends each group to a single task, so it only suits groups of bounded size. These operators split
each group into ordered ranges called *blocks*. Blocks are processed independently, and only one small summary row
per block is needed to propagate counts or values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.session import materialize


def compute_block_offsets(
    df: DataFrame, group_cols: Sequence[str], block_col: str, size: str = "count(*)"
) -> DataFrame:
    """Return one row per block with its size (`block_rows`) and its offset within the group (`rows_before`)."""
    cumulative_rows = F.sum("block_rows").over(
        Window.partitionBy(*group_cols).orderBy(block_col)
    )
    block_sizes = aggregate_by(df, [*group_cols, block_col], block_rows=size)
    return block_sizes.withColumn("rows_before", cumulative_rows - F.col("block_rows"))


def number_rows_in_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. The input must include each block's `rows_before` offset."""
    block_window = Window.partitionBy(*group_cols, block_col).orderBy(*order_cols)
    return df.withColumn(
        output_col, F.col("rows_before") + F.row_number().over(block_window)
    )


def assign_range_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_block`."""
    # Range boundaries are sampled, so materialize the result to give all downstream readers the same blocks.
    return materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within groups of any size, ordered by `order_cols` ascending with nulls first."""
    blocks = assign_range_blocks(df, group_cols, order_cols)
    offsets = compute_block_offsets(blocks, group_cols, "_block").select(
        *group_cols, "_block", "rows_before"
    )
    joined = skew_join(blocks, offsets, [*group_cols, "_block"])
    return number_rows_in_blocks(
        joined, group_cols, "_block", order_cols, output_col
    ).drop("_block", "rows_before")


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `value_cols`, for groups of any size.

    `order_cols` must uniquely identify a row within its group. `previous` is null for the first row of each group.
    """
    values = F.struct(*value_cols)
    blocks = assign_range_blocks(df, group_cols, order_cols)
    previous_block_values = (
        blocks.groupBy(*group_cols, "_block")
        .agg(F.max_by(values, F.struct(*order_cols)).alias("_carried"))
        .withColumn(
            "_carried",
            F.lag("_carried").over(Window.partitionBy(*group_cols).orderBy("_block")),
        )
    )
    previous_in_block = F.lag(values).over(
        Window.partitionBy(*group_cols, "_block").orderBy(*order_cols)
    )
    joined = skew_join(blocks, previous_block_values, [*group_cols, "_block"])
    return joined.withColumn(
        "previous", F.coalesce(previous_in_block, "_carried")
    ).drop("_block", "_carried")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a running total `NAME_so_far`, including the current row, for each of `value_cols`.

    Values must be non-null, and `order_cols` must uniquely identify a row within its group. Groups may be any size.
    """
    blocks = assign_range_blocks(df, group_cols, order_cols)
    offset_window = Window.partitionBy(*group_cols).orderBy("_block")
    offsets = F.struct(
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(name)
            for name in value_cols
        )
    )
    block_sums = aggregate_by(
        blocks, [*group_cols, "_block"], **{name: f"sum({name})" for name in value_cols}
    )
    joined = skew_join(
        blocks,
        block_sums.select(*group_cols, "_block", offsets.alias("_before")),
        [*group_cols, "_block"],
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols)
    totals = {
        f"{name}_so_far": F.col("_before")[name] + F.sum(name).over(block_window)
        for name in value_cols
    }
    return joined.withColumns(totals).drop("_block", "_before")


def with_nested_ranks(
    df: DataFrame, group_cols: Sequence[str], levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a 1-based dense rank per level, ordered by its keys and partitioned by `group_cols` and all earlier keys.

    All levels share one sort order. Only rows whose window partition continues from the previous block need an offset.
    """
    keys = list(
        dict.fromkeys(
            [
                *group_cols,
                *(key for level_cols in levels.values() for key in level_cols),
            ]
        )
    )
    blocks = assign_range_blocks(df, [], keys).repartition("_block")
    partition_specs = list(
        accumulate(
            levels.values(),
            lambda acc, level_cols: [*acc, *level_cols],
            initial=list(group_cols),
        )
    )
    for (name, level_cols), partition_cols in zip(levels.items(), partition_specs):
        block_window = Window.partitionBy("_block", *partition_cols).orderBy(
            *level_cols or ["_block"]
        )
        blocks = blocks.withColumn(
            name, F.dense_rank().over(block_window).cast("bigint")
        )

    def null_safe_equals(
        columns: Sequence[str], left_prefix: str, right_prefix: str
    ) -> str:
        return " AND ".join(
            [
                "true",
                *(
                    f"{left_prefix}{column} <=> {right_prefix}{column}"
                    for column in columns
                ),
            ]
        )

    row_struct = f"struct({', '.join([*keys, *levels])})"
    boundaries = aggregate_by(
        blocks, ["_block"], _first=f"min({row_struct})", _last=f"max({row_struct})"
    )
    boundaries = derive(boundaries, _before="lag(_last) OVER (ORDER BY _block)")
    offsets, ranks = {}, {}
    for (name, level_cols), partition_cols in zip(levels.items(), partition_specs):
        preceding_ranks = f"_before.{name} - int({null_safe_equals(level_cols, '_before.', '_first.')})"
        offset_increment = F.expr(
            f"IF(_before IS NOT NULL AND {null_safe_equals(partition_cols, '_before.', '_first.')}, {preceding_ranks}, 0)"
        )
        offset_window = Window.partitionBy(
            *(f"_first.{key}" for key in partition_cols)
        ).orderBy("_block")
        offsets[f"_{name}"] = F.sum(offset_increment).over(offset_window)
        ranks[name] = (
            f"{name} + IF({null_safe_equals(partition_cols, '', '_first.')}, _{name}, 0)"
        )
    joined = blocks.join(boundaries.withColumns(offsets), "_block")
    return derive(joined, **ranks).select(*df.columns, *levels)
