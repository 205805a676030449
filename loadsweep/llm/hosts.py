"""Keep a bounded partition of a large table in each task's memory and stream any number of other rows against it.

A *host* is one partition, `residents` is the in-memory build side, and `visitors` is the stream side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOST_BYTES = 64 * 1024 * 1024

Service = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def estimate_num_hosts(
    residents: DataFrame, row_bytes_expr: str, host_bytes: int
) -> int:
    """Estimate the partition count from the data size, scaling up to the default parallelism if rows allow."""
    num_rows, total_bytes = residents.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_expr}), 0)"
    ).first()
    return max(
        1,
        math.ceil(total_bytes / host_bytes),
        min(num_rows, residents.sparkSession.sparkContext.defaultParallelism),
    )


def stream_past(
    residents: DataFrame,
    visitors: DataFrame,
    hosts: int,
    serve: Service,
    returns: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Co-partition both DataFrames by their `host` column and call `serve` once per partition.

    `serve` receives the partition's `residents` as one table and its `visitors` as an iterator of batches. Build-side
    rows are shuffled once, regardless of the size of the stream side. Stream-side rows arrive sorted by `order` and
    are never all in memory at once. A partition produces no output if either side is empty.
    """

    def wrap_in_struct(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.col("host").cast("int"), F.struct(*df.drop("host").columns).alias(side)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def extract_side(batch: pa.RecordBatch, side: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_struct_array(batch[side].drop_null())

        build_batches = []
        for batch in batches:
            build_batches.append(extract_side(batch, "resident"))
            if batch["resident"].null_count and any(map(len, build_batches)):
                stream_batches = (
                    extract_side(next_batch, "visitor")
                    for next_batch in chain([batch], batches)
                )
                yield from serve(pa.Table.from_batches(build_batches), stream_batches)

    combined_df = wrap_in_struct(residents, "resident").unionByName(
        wrap_in_struct(visitors, "visitor"), allowMissingColumns=True
    )
    sort_keys = [
        F.col("resident").isNull(),
        *(F.col("visitor")[column] for column in order),
    ]
    return (
        combined_df.repartitionById(hosts, "host")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(process_partition, returns)
    )
