"""An inverted index of a corpus, built in one pass without a shuffle and stored as Parquet.

The corpus is indexed in *segments* of a few megabytes of text. A segment has one row that lists its documents and one
row of postings per term, so even a term that occurs in every document cannot cause an oversized row or a skewed task.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsweep.llm.arrays import (
    bounded_slices,
    to_single_row_list_array,
    pack_binary_column,
    run_start_mask,
)
from loadsweep.llm.tasks import configure_executors, sanitize_text
from loadsweep.session import new_work_folder

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

SEGMENT_BYTES = 8 * 1024 * 1024
SEGMENT_DOCS = 1 << 14

# NumPy dtypes for packed postings: the document's index within its segment, and the term frequency.
PLACE, FREQUENCY = "<u2", "<u4"


def extract_terms(text: Column | str) -> Column:
    """Tokenise text into terms, preserving order and duplicates. Null text has no terms."""
    lowercased = F.translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)


def _index_segment(segment_id: int, docs: pa.RecordBatch) -> pa.Table:
    normalised = [
        text.translate(_TERM_BYTES).strip() or None
        for text in docs["text"].cast(pa.binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(pa.array(normalised, pa.string()))
    lengths = pc.list_value_length(tokens).fill_null(0)
    terms = tokens.flatten().dictionary_encode()
    doc_indices = np.repeat(np.arange(len(docs)), lengths.to_numpy())
    pairs, frequencies = np.unique(
        terms.indices.to_numpy().astype(np.int64) << 16 | doc_indices,
        return_counts=True,
    )
    offsets = np.flatnonzero(np.append(run_start_mask(pairs >> 16), True))
    postings = {
        "term": terms.dictionary,
        "df": np.diff(offsets),
        "places": pack_binary_column(pairs.astype(PLACE), offsets),
        "frequencies": pack_binary_column(frequencies.astype(FREQUENCY), offsets),
    }
    doc_metadata = {
        "doc_ids": to_single_row_list_array(docs["doc_id"]),
        "lengths": to_single_row_list_array(lengths),
    }
    table = pa.concat_tables(
        [pa.table(postings), pa.table(doc_metadata)], promote_options="default"
    )
    return table.append_column("segment", pa.array(np.full(len(table), segment_id)))


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_segments() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Applying a minimum size per text also caps the number of documents per segment.
            sizes = np.maximum(
                pc.binary_length(batch["text"]).to_numpy(),
                -(-segment_bytes // SEGMENT_DOCS),
            )
            yield from (
                batch[row_slice] for row_slice in bounded_slices(sizes, segment_bytes)
            )

    for segment_id, docs in enumerate(
        iter_segments(), TaskContext.get().partitionId() << 32
    ):
        yield from _index_segment(segment_id, docs).to_batches()


class InvertedIndex:
    """An inverted index persisted in `folder`. It outlives executors and sessions and can be queried repeatedly."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        index_df = spark.read.parquet(folder)
        self.postings = index_df.filter("term IS NOT NULL").select(
            "segment", "term", "df", "places", "frequencies"
        )
        self.segments = index_df.filter("term IS NULL").select(
            "segment", "doc_ids", "lengths"
        )

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> InvertedIndex:
        """Index all whole texts into a new `folder`, by default one under `spark.checkpoint.dir`.

        Every row is a document, also a repeated one or one with a null id. A null or empty text has no terms, and a
        very long one gets a segment to itself. No rows give an empty index, and other columns are ignored.
        """
        spark = docs.sparkSession
        configure_executors(spark)
        folder = folder or new_work_folder(spark, "inverted-index")
        texts = docs.select(
            F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
        )
        schema = f"""term string, df bigint, places binary, frequencies binary,
            doc_ids array<{texts.schema["doc_id"].dataType.simpleString()}>, lengths array<int>, segment bigint"""
        texts.mapInArrow(
            partial(_index_partition, segment_bytes), schema
        ).write.parquet(folder, compression="zstd")
        return cls(spark, folder)

    @cached_property
    def totals(self) -> tuple[int, int]:
        """The number of documents with at least one term, and the total number of term occurrences."""
        lengths = self.segments.select(F.explode("lengths").alias("length"))
        return tuple(
            lengths.selectExpr(
                "count_if(length > 0)", "coalesce(sum(length), 0)"
            ).first()
        )
