"""Hard negative mining for contrastive training: find differently labelled rows that score close to a true positive.

Embeddings are quantised to integers and packed into bit planes, and every score is exact (see `bit_planes`). Packs
are hash-partitioned by id, so frequent labels and duplicate vectors do not cause skew. Each task keeps its partition
in memory, streams the anchors in blocks, and emits only the top k candidates per anchor. The first pass finds the
positives, and the second finds the negatives within the score band derived from each positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsweep.llm import bit_planes
from loadsweep.llm.arrays import (
    iter_vector_blocks,
    get_list_values,
    to_single_row_list_array,
    lengths_to_offsets,
    unpack_binary_column,
)
from loadsweep.llm.hosts import HOST_BYTES, estimate_num_hosts, stream_past
from loadsweep.llm.tasks import configure_executors
from loadsweep.session import materialize

# Sized so that a block's lookup tables and its scores for one pack fit in the CPU cache.
PACK_ROWS = 512
BLOCK_ANCHORS = 128

_PACK_SCHEMA = "ids array<bigint>, labels array<string>, planes int, bits binary"
_BAND_SCHEMA = (
    "struct<low: bigint, high: bigint, positive_id: bigint, positive_score: bigint>"
)
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each vector component x is quantised to floor(`scale` * x). Up to `positives` positives are selected per anchor,
    and up to `negatives` negatives per positive.

    A negative must score between `min_percent` and `max_percent` of its positive's score: lower-scoring rows are too
    easy, and higher-scoring rows are likely to be mislabelled positives.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95

    def __post_init__(self) -> None:
        if min(self.scale, self.positives, self.negatives) < 1:
            raise ValueError("scale, positives and negatives must be at least 1")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(
                "min_percent and max_percent must lie in that order from 0 to 100"
            )

    def band(self, positive_id: Column, score: Column) -> Column:
        """Return the inclusive range of integer scores allowed for a positive's negatives."""
        decimal_score = score.cast("decimal(20, 0)")
        low = F.ceil(decimal_score * self.min_percent / 100)
        high = F.floor(decimal_score * self.max_percent / 100)
        return F.struct(low, high, positive_id, score).cast(_BAND_SCHEMA)


def _quantise_vectors(
    df: DataFrame, is_anchor: Column, scale: int, columns: tuple[str, str, str]
) -> DataFrame:
    """Drop invalid rows, deduplicate by id and quantise. Return `id`, `label`, `vector`, `dimension`, `is_anchor`."""
    row_id, label, vector = map(F.col, columns)
    selected_df = df.select(
        row_id.cast("bigint").alias("id"),
        label.cast("string").alias("label"),
        vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )

    def apply_scale(x: Column) -> Column:
        return x.cast("double") * scale

    # Null, NaN and infinity all fail the comparison, as does any vector whose inner products could overflow.
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(apply_scale(x)) + 1, 2)
    )
    valid_df = selected_df.filter(
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & (squared_norm < float(_HIGHEST))
    )
    deduped_df = valid_df.groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row"),
        F.max("is_anchor").alias("asks"),
    )
    return materialize(deduped_df, free_shuffles=True).select(
        "id",
        "row.label",
        F.transform("row.vector", lambda x: F.floor(apply_scale(x))).alias("vector"),
        F.size("row.vector").alias("dimension"),
        F.col("asks").alias("is_anchor"),
    )


def _pack_candidates(
    pack_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, vectors in (
        block for batch in batches for block in iter_vector_blocks(batch, pack_rows)
    ):
        packed = bit_planes.pack(vectors)
        columns = [
            to_single_row_list_array(rows["id"]),
            to_single_row_list_array(rows["label"]),
            np.int32([len(packed)]),
            [packed.tobytes()],
        ]
        yield pa.record_batch(columns, names=["ids", "labels", "planes", "bits"])


class _TopKCandidates:
    """Tracks the running top k candidates per score band, ordered by descending score, then ascending id."""

    def __init__(self, bands: pa.StructArray, k: int) -> None:
        self._low = bands.field("low").to_numpy()
        self._high = bands.field("high").to_numpy()
        self.scores = np.full((len(bands), k), _LOWEST)
        self.ids = np.full((len(bands), k), _HIGHEST)

    def offer(self, ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray) -> None:
        """Merge candidates into the top k. `scores` and the `eligible` mask have shape (bands, candidates)."""
        k = self.scores.shape[1]
        kth_score = self.scores[:, -1]
        kth_id = self.ids[:, -1]
        in_range = (scores >= np.maximum(self._low, kth_score)[:, None]) & (
            scores <= self._high[:, None]
        )
        bands, columns = np.divmod(np.flatnonzero(in_range & eligible), len(ids))
        ids, scores = ids[columns], scores[bands, columns]
        is_better = (scores > kth_score[bands]) | (ids < kth_id[bands])
        changed_bands = np.unique(bands[is_better])
        bands = np.concatenate([np.repeat(changed_bands, k), bands[is_better]])
        ids = np.concatenate([self.ids[changed_bands].ravel(), ids[is_better]])
        scores = np.concatenate([self.scores[changed_bands].ravel(), scores[is_better]])
        order = np.lexsort((ids, ~scores, bands))
        top_k_indices = order[
            np.searchsorted(bands[order], changed_bands)[:, None] + np.arange(k)
        ]
        self.ids[changed_bands], self.scores[changed_bands] = (
            ids[top_k_indices],
            scores[top_k_indices],
        )


def _score_candidates(
    same_label: bool, k: int, packs: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score streamed anchors against one task's packs and yield the top k candidates per anchor and band."""
    labels = pc.list_flatten(packs["labels"]).combine_chunks().dictionary_encode()
    plane_counts = packs["planes"].to_pylist()
    ids = [get_list_values(packs, "ids", row) for row in range(len(packs))]
    label_codes = np.split(
        labels.indices.to_numpy(),
        lengths_to_offsets([len(row_ids) for row_ids in ids])[1:-1],
    )
    packed = [
        bits.reshape(num_planes, len(bits) // num_planes // len(row_ids), len(row_ids))
        for bits, num_planes, row_ids in zip(
            unpack_binary_column(packs["bits"], "u1"), plane_counts, ids
        )
    ]
    for batch in batches:
        encoded_batch = batch.append_column(
            "code", pc.index_in(batch["label"], labels.dictionary).fill_null(-1)
        )
        for anchors, vectors in iter_vector_blocks(encoded_batch, BLOCK_ANCHORS):
            lookup_tables = bit_planes.subset_sums(vectors, max(plane_counts))
            bands = anchors["bands"].flatten()
            anchor_indices = np.repeat(
                np.arange(len(anchors)),
                pc.list_value_length(anchors["bands"]).to_numpy(),
            )
            anchor_ids, anchor_codes = (
                anchors[name].to_numpy()[anchor_indices, None]
                for name in ("id", "code")
            )
            top_k = _TopKCandidates(bands, k)
            for pack_ids, pack_codes, bits in zip(ids, label_codes, packed):
                eligible = (pack_codes == anchor_codes) == same_label
                if eligible.any():
                    scores = bit_planes.inner_products(lookup_tables, bits)[
                        anchor_indices
                    ]
                    top_k.offer(
                        pack_ids,
                        scores,
                        eligible & (pack_ids != anchor_ids) if same_label else eligible,
                    )
            band, rank = np.nonzero(top_k.scores > _LOWEST)
            columns = [
                anchor_ids[band, 0],
                bands.take(band),
                top_k.ids[band, rank],
                top_k.scores[band, rank],
            ]
            yield pa.record_batch(columns, names=["anchor_id", "band", "id", "score"])


def _find_top_k_candidates(
    packs: DataFrame, anchors: DataFrame, num_hosts: int, same_label: bool, k: int
) -> DataFrame:
    """Return the `id`, `score` and `rank` of the top k same- or different-label rows per `anchor_id` and `band`."""
    build_df = packs.withColumn(
        "host", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(num_hosts))
    )
    stream_df = anchors.withColumn(
        "host", F.explode(F.sequence(F.lit(0), F.lit(num_hosts - 1)))
    )
    schema = f"anchor_id bigint, band {_BAND_SCHEMA}, id bigint, score bigint"
    scored_df = stream_past(
        build_df,
        stream_df,
        num_hosts,
        partial(_score_candidates, same_label, k),
        schema,
        ["dimension", "label"],
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "band.positive_id").orderBy(
            F.desc("score"), "id"
        )
    )
    return scored_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    pack_rows: int = PACK_ROWS,
    host_bytes: int = HOST_BYTES,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets.

    The output columns are `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`.

    An anchor's positives are the highest-scoring other rows with the same label. Each positive's negatives are the
    highest-scoring rows with a different label within its score band; a positive that scores below zero has none.
    Ties are broken by the smaller id, and fewer rows are returned if there are not enough candidates.

    Rows are dropped if their id, label or vector is null, if a component is null or not finite, or if the vector's
    squared norm would overflow 64 bits. Vectors may have any dimension; shorter ones are treated as zero-padded.
    Rows are deduplicated by id, keeping the smallest (label as a string, vector). Empty input produces empty output,
    and other columns are ignored. `pack_rows` and `host_bytes` only affect performance.
    """
    configure_executors(df.sparkSession)
    quantised = _quantise_vectors(
        df, is_anchor, config.scale, (id_col, label_col, vector_col)
    )
    anchors = materialize(quantised.filter("is_anchor").drop("is_anchor"))
    # Sorting keeps few labels in each pack and anchor block, so the positive search can skip most pack-block pairs.
    candidates = quantised.drop("is_anchor").sortWithinPartitions("dimension", "label")
    packs = materialize(
        candidates.mapInArrow(partial(_pack_candidates, pack_rows), _PACK_SCHEMA)
    )
    num_hosts = estimate_num_hosts(packs, "length(bits) + 24 * size(ids)", host_bytes)

    unbounded_band = F.struct(F.lit(_LOWEST), F.lit(_HIGHEST), F.lit(0), F.lit(0)).cast(
        _BAND_SCHEMA
    )
    positives = _find_top_k_candidates(
        packs,
        anchors.withColumn("bands", F.array(unbounded_band)),
        num_hosts,
        True,
        config.positives,
    )
    bands = positives.groupBy("anchor_id").agg(
        F.collect_list(config.band(F.col("id"), F.col("score"))).alias("bands")
    )
    anchors_with_bands = anchors.join(
        bands.withColumnRenamed("anchor_id", "id").hint("merge"), "id"
    )
    return _find_top_k_candidates(
        packs, anchors_with_bands, num_hosts, False, config.negatives
    ).selectExpr(
        "anchor_id",
        "band.positive_id",
        "rank",
        "id AS negative_id",
        "band.positive_score",
        "score AS negative_score",
    )
