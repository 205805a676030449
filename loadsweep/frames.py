"""DataFrame helpers for applying named SQL expressions and joining skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
)

from loadsweep.session import materialize, apply_tuning_defaults

BROADCAST_THRESHOLD_BYTES = 10 * 1024 * 1024
RANGE_CHUNK_SIZE = 4096

# Per-row overhead in a broadcast hash table, excluding the column values.
_BYTES_PER_ROW = 64


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_evaluated_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, that downstream steps can filter on or reuse without re-evaluation.

    Spark inlines a projected expression into every filter that references it, so a document
    would be parsed once per reference. Generator output is not inlined.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate_by(
    rows: DataFrame, keys: Sequence[str | Column], /, **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to `lookup_df`, which has few rows per key, using null-safe equality.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not the case
    for a table just grouped by `keys`. Spark treats the null-safe comparison as a different join key, so
    it reshuffles the small side and the skew join optimization can still apply.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def _estimate_field_bytes(field: StructField) -> Column:
    value, dtype = F.col(field.name), field.dataType
    if isinstance(dtype, (NumericType, BooleanType)):
        return F.lit(8)
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        payload_bytes = 8 * F.array_size(value).cast("bigint")
    else:
        payload_bytes = F.octet_length(
            value
            if isinstance(dtype, (StringType, BinaryType))
            else value.cast("string")
        )
    return 16 + F.coalesce(payload_bytes, F.lit(0)).cast("bigint")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its estimated size is at most `max_bytes`.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    apply_tuning_defaults(df.sparkSession)
    df = materialize(df)
    size_bytes = df.select(
        F.sum(reduce(add, map(_estimate_field_bytes, df.schema), F.lit(_BYTES_PER_ROW)))
    ).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def explode_range(
    rows: DataFrame, count: str, index_col: str, row_key: Sequence[str]
) -> DataFrame:
    """Repeat each row `count` times, with a zero-based copy index in `index_col`.

    The range is split into chunks that are repartitioned before they are exploded, so a row
    with a very large count is distributed across the cluster instead of overloading one task.
    """
    # An explicit partition count prevents AQE from coalescing the partitions, which are tiny before the explode.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        derive(rows, _last=f"bigint({count}) - 1")
        .filter("_last >= 0")
        .selectExpr("*", f"explode(sequence(0L, _last, {RANGE_CHUNK_SIZE}L)) AS _first")
        .repartition(num_partitions, *row_key, "_first")
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {RANGE_CHUNK_SIZE - 1}, _last))) AS {index_col}",
        )
        .drop("_first", "_last")
    )
