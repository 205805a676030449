"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated before the search, however many documents share them. Two fingerprints within Hamming
distance r match in at least k of r + k bit blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
Each fingerprint is therefore assigned to one bucket (*cell*) per combination of blocks, and only probes the trees of
its own cells. Cells are hash-partitioned into shards of bounded size, and oversized cells are split across shards.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadsweep.frames import BROADCAST_THRESHOLD_BYTES, broadcast_if_small, skew_join
from loadsweep.llm.arrays import get_list_values, to_single_row_list_array
from loadsweep.llm.bk_tree import BkForest
from loadsweep.llm.components import (
    STAR_EDGE_SCHEMA,
    connected_components,
    contract_edges,
)
from loadsweep.llm.joins import join_summary_as_struct
from loadsweep.llm.tasks import map_texts
from loadsweep.session import materialize
from loadsweep.shipping import distribute_library

_BATCH_BYTES = 4 * 1024 * 1024
_SHINGLE_BATCH_SIZE = 65535
_EDGE_BATCH_SIZE = 1 << 19
# Matches up to 1 MiB of text, extended to the next whitespace so that no word is split.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)
_CELL_ROWS = 1024
_MAX_KEY_BLOCKS = 4


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: shingles have `shingle_words` words, and near duplicates differ in at most `max_distance` bits.

    `shard_rows` and `broadcast_bytes` only affect execution. A shard holds about `shard_rows` fingerprints. The shards'
    trees are broadcast if they fit within `broadcast_bytes`, and are otherwise shuffle-joined with their probes.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_rows: int = 100_000
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 32:
            raise ValueError(
                "shingle_words must be positive, and max_distance from 0 to 32"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bits that are set in more than half of the shingles' XXH64 hashes, as a signed integer.

        ASCII letters are lowercased. A text with too few words forms a single shingle, and one with none returns zero.
        """
        words = chain.from_iterable(
            chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
        )
        head = list(islice(words, self.shingle_words))
        shifted_iters = [
            islice(it, offset, None)
            for offset, it in enumerate(tee(chain(head, words), len(head)))
        ]
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_iters)), repeat(self.seed)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(hash_batch)
        return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def key_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` are equal under at least one.

    Larger corpora get more and wider masks.
    """
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        num_blocks = max_distance + key_blocks
        if num_fingerprints <= _CELL_ROWS << (64 * key_blocks // num_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_shard(entries: pa.Table) -> pa.Table:
    forest = BkForest.build(
        *(entries[name].to_numpy() for name in ("cell", "fingerprint", "id"))
    )
    arrays = {
        name: to_single_row_list_array(values)
        for name, values in forest._asdict().items()
    }
    return pa.table({"shard": entries["shard"][:1], **arrays})


def _probe_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each row's forest for its probes, contracting edges incrementally to limit memory use on large groups."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            forest = BkForest(
                *(get_list_values(batch, name, row_index) for name in BkForest._fields)
            )
            cells, fingerprints, ids = (
                array.to_numpy()
                for array in batch["probes"][row_index].values.flatten()
            )
            edges, num_pending = [], 0
            for probe_indices, matched_ids in forest.search(
                cells, fingerprints, radius
            ):
                edges.append(np.stack([ids[probe_indices], matched_ids]))
                num_pending += len(matched_ids)
                if num_pending > _EDGE_BATCH_SIZE:
                    edges = [np.stack(contract_edges(*np.hstack(edges)))]
                    num_pending = 0
            yield pa.record_batch(
                list(contract_edges(*np.hstack(edges))), names=["node", "root"]
            )


def build_similarity_edges(distinct: DataFrame, simhash: SimHash) -> DataFrame:
    """Return contracted edges between the `id`s of distinct `fingerprint`s within the maximum Hamming distance."""
    spark = distinct.sparkSession
    distribute_library(spark)
    num_rows = distinct.count()
    masks = key_masks(simhash.max_distance, num_rows)
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows * len(masks) / simhash.shard_rows),
    )
    cells = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    entries = distinct.select(
        "fingerprint", "id", F.explode(F.array(*cells)).alias("cell")
    )

    part_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / simhash.shard_rows).alias("parts")
    )
    entries, skew_col = join_summary_as_struct(
        entries, part_counts.filter("parts > 1"), {"cell": F.col("cell")}
    )
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.coalesce(F.col(skew_col)["parts"], F.lit(1))
    )
    entries = entries.withColumn("part", salt).drop(skew_col)

    first_shard = F.pmod("cell", F.lit(num_shards))
    forests = (
        entries.withColumn("shard", (first_shard + F.col("part")) % num_shards)
        .groupBy("shard")
        .applyInArrow(
            _build_shard,
            "shard bigint, "
            + ", ".join(f"{name} array<bigint>" for name in BkForest._fields),
        )
    )
    # Edges are undirected, so each part of a split cell only needs to probe itself and earlier parts.
    probes = (
        entries.withColumn("searched", F.explode(F.sequence(F.lit(0), "part")))
        .groupBy(
            ((first_shard + F.col("searched")) % num_shards).alias("shard"), "part"
        )
        .agg(F.collect_list(F.struct("cell", "fingerprint", "id")).alias("probes"))
    )
    probes_with_forests = probes.join(
        broadcast_if_small(forests, simhash.broadcast_bytes), "shard"
    )
    return probes_with_forests.mapInArrow(
        partial(_probe_shards, simhash.max_distance), STAR_EDGE_SCHEMA
    )


def _compute_fingerprints(
    docs: DataFrame, simhash: SimHash, name: Column, text_col: str
) -> DataFrame:
    """Return each row's key (`name`) and `fingerprint`, computed in a single pass over the texts."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(simhash.fingerprint, texts.cast(pa.large_binary()).to_pylist()),
            pa.int64(),
        )

    fingerprint = map_texts(
        docs.sparkSession, fingerprint_batch, text_col, "bigint", _BATCH_BYTES
    )
    return docs.select(name.alias("name"), fingerprint.alias("fingerprint"))


def _assign_component_roots(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest `name` and its connected component's `root` fingerprint.

    The graph uses fingerprints as nodes, so null or duplicate document ids do not affect it.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("name").alias("name"))
    )
    roots = connected_components(
        build_similarity_edges(distinct.withColumn("id", F.col("fingerprint")), simhash)
    )
    joined = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    return joined.selectExpr(
        "fingerprint", "name", "coalesce(root, fingerprint) AS root"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Groups depend only on the text, and ids may be of any orderable type. Duplicate rows are preserved, and a shared id
    does not connect rows. Rows with a null id are grouped normally; a group with only null ids has a null
    `component_id`. Null texts and texts with no words have fingerprint zero. Texts are hashed in chunks, without
    truncation. Empty input gives empty output.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs, simhash, F.col(id_col), text_col)
    )
    fingerprint_roots = _assign_component_roots(fingerprints, simhash)
    component_ids = fingerprint_roots.groupBy("root").agg(
        F.min("name").alias("component_id")
    )
    components = skew_join(fingerprint_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return skew_join(
        fingerprints.withColumnRenamed("name", "doc_id"),
        components,
        ["fingerprint"],
        "left",
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids ordered last. Ties on id are broken by a digest of the text,
    then by a hash of the row, so the result is deterministic.
    """
    doc_id = F.col(id_col)
    digest = F.unhex(F.sha2(text_col, 256))
    row_key = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), digest.alias("digest")
    )
    fingerprint_roots = _assign_component_roots(
        _compute_fingerprints(docs, simhash, row_key, text_col), simhash
    )
    canonical_keys = fingerprint_roots.groupBy("root").agg(F.min("name").alias("name"))
    # The window prunes duplicate rows before the texts are shuffled, and the join reuses the same shuffle.
    row_num = F.row_number().over(
        Window.partitionBy("name").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduped = (
        docs.select(row_key.alias("name"), F.struct("*").alias("row"))
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return deduped.join(canonical_keys, "name", "left_semi").select("row.*")
