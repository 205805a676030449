"""Document fingerprints that are robust to insertions, deletions and moved passages.

Locally consistent parsing turns each text into a hierarchy of hashed phrases. A fingerprint holds the `root` hash,
which identifies exact duplicates, and a bottom-k `sketch` of the hashes from all levels, which estimates similarity.
Texts are parsed in full within their input partition, in linear time and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsweep.llm.arrays import concat_ranges, run_start_mask
from loadsweep.llm.consistent_parsing import parse
from loadsweep.llm.tasks import (
    map_texts,
    configure_executors,
    sanitize_text,
    iter_batch_slices,
)

FINGERPRINT_SCHEMA = "struct<root: bigint, sketch: array<int>>"

_BATCH_BYTES = 512 * 1024
_PENDING_ENTRIES = 1 << 18


@dataclass(frozen=True)
class Fingerprinter:
    """Computes document fingerprints with sketches of up to `sketch_size` phrase hashes.

    Phrases shorter than `min_chars` are excluded because they recur in unrelated texts. Similarity estimates have a
    standard error of at most 0.5 / sqrt(`sketch_size`).
    """

    sketch_size: int = 128
    min_chars: int = 8

    def __post_init__(self) -> None:
        if self.sketch_size < 1:
            raise ValueError("sketch_size must be at least 1")

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a fingerprint column of type `FINGERPRINT_SCHEMA`. Identical texts always get identical fingerprints.

        Null is treated as empty text, which has root 0 and an empty sketch. For other texts the root counts regardless
        of length, so the sketch is never empty. Long texts are parsed in full, in chunks that need about 50 MB in
        addition to the text. Empty input gives empty output, other columns pass through, and an existing `output_col`
        is overwritten.
        """
        fingerprints = map_texts(
            docs.sparkSession,
            self._of_texts,
            text_col,
            FINGERPRINT_SCHEMA,
            _BATCH_BYTES,
        )
        return docs.withColumn(output_col, fingerprints)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints; null if either is null.

        Identical texts, including two empty ones, score 1. The smallest hashes in the union of the sketches are a
        uniform sample of all their phrases, so the estimate is the fraction present in both (Broder, 1997).
        """
        sample = F.slice(
            F.sort_array(F.array_union(left["sketch"], right["sketch"])),
            1,
            self.sketch_size,
        )
        intersection = F.array_intersect(
            sample, F.array_intersect(left["sketch"], right["sketch"])
        )
        estimate = F.try_divide(F.array_size(intersection), F.array_size(sample))
        return F.when(left["root"] == right["root"], 1.0).otherwise(estimate)

    def phrases(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `level` (1-based), `start`, `end` and `signature` for each phrase of at least `min_chars`.

        Spans are 0-based code point offsets, end exclusive. Phrases with the same signature have the same text, so
        grouping by it finds repeated passages. Null and empty texts have no phrases, and duplicate rows each produce
        their own. Ids are passed through unchanged, and other columns are ignored.
        """
        configure_executors(docs.sparkSession)
        texts = docs.select(
            F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
        )
        id_type = texts.schema["doc_id"].dataType.simpleString()
        return texts.mapInArrow(
            self._phrases,
            f"doc_id {id_type}, level int, start long, end long, signature long",
        )

    def _of_texts(self, texts: pa.Array) -> pa.Array:
        """Fingerprint a batch of texts. Each 64-bit entry packs a text index (high half) and 31 hash bits (low)."""
        lengths = pc.utf8_length(texts).to_numpy()
        roots = np.zeros(len(texts), np.uint64)
        text_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << 32
        entries = [np.zeros(0, np.uint64)]
        for _, hashes, text_indices, starts, ends in parse(texts.to_pylist()):
            phrase_lengths = ends - starts
            is_root = phrase_lengths == lengths[text_indices]
            roots[text_indices[is_root]] = hashes[is_root]
            selected = np.flatnonzero(is_root | (phrase_lengths >= self.min_chars))
            entries.append(
                text_prefixes[text_indices[selected]] | hashes[selected] >> 33
            )
            if sum(map(len, entries)) > _PENDING_ENTRIES:
                entries = [self._smallest(entries, text_prefixes)]
        bottom_k = self._smallest(entries, text_prefixes)
        sketches = pa.ListArray.from_arrays(
            np.searchsorted(bottom_k, text_prefixes), bottom_k.astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            [roots.view(np.int64), sketches], ["root", "sketch"]
        )

    def _smallest(
        self, entries: list[np.ndarray], text_prefixes: np.ndarray
    ) -> np.ndarray:
        """Return the `sketch_size` smallest distinct entries for each text, in sorted order."""
        sorted_entries = np.sort(np.concatenate(entries))
        sorted_entries = sorted_entries[run_start_mask(sorted_entries)]
        offsets = np.searchsorted(sorted_entries, text_prefixes)
        return sorted_entries[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), self.sketch_size))
        ]

    def _phrases(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"], _BATCH_BYTES)
        ):
            for level, hashes, text_indices, starts, ends in parse(
                docs["text"].to_pylist()
            ):
                selected = np.flatnonzero(ends - starts >= self.min_chars)
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"].take(text_indices[selected]),
                        "level": np.full(len(selected), level, np.int32),
                        "start": starts[selected],
                        "end": ends[selected],
                        "signature": hashes[selected].view(np.int64),
                    }
                )
