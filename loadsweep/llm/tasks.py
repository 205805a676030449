"""Helpers for running the operators' Python code in Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loadsweep.llm.arrays import bounded_slices
from loadsweep.shipping import distribute_library

# Spark's default Arrow batches reach 64 MB, and several copies of each are held outside the executor heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "7800k"


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices of about `batch_bytes` bytes. Texts are never split, so an oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), batch_bytes)


def configure_executors(spark: SparkSession) -> None:
    """Distribute the library to the executors and lower the Arrow batch size unless it is already configured."""
    distribute_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    batch_bytes: int,
) -> Column:
    """Apply `func` as an Arrow UDF to the output of `sanitize_text`, in batches of about `batch_bytes` bytes."""
    configure_executors(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts, batch_bytes):
                yield func(texts[batch_slice])
                # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(sanitize_text(text))
