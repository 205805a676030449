"""Ranked lexical search by pipelined term partitioning (Moffat, Webber, Zobel and Baeza-Yates, 2007).

Every term is owned by one of a few stages. The items to search for travel through these stages in bundles, and
carry sparse accumulators: the documents that they have met so far, with their partial scores. At each stage a cogroup
brings a bundle together with the postings of the terms that the stage owns, and their contributions are added.

Stages own terms from the rarest to the most frequent. Their borders follow from what the items ask for, so that all
accumulators that are shuffled have at most a third as many entries as the postings that the bundles meet. They fill
up only in the last stage, which passes on nothing but each item's leaders. A stage works segment by segment of the
index, so a task's share is bounded however frequent a term is. Scores are integers, and nothing is pruned: the result
is exact and does not depend on how the work is divided.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadsweep.frames import broadcast_if_small, aggregate_by
from loadsweep.llm.arrays import get_list_values, unpack_binary_column
from loadsweep.llm.inverted_index import FREQUENCY, PLACE, InvertedIndex, extract_terms
from loadsweep.llm.tasks import configure_executors
from loadsweep.session import materialize

STAGES = 4
BUNDLE_ITEMS = 256

# Each stage may pass on so many times as many accumulators as the stage before.
_GROWTH_FACTOR = 4
# Terms are owned in classes of similar frequency, four to a doubling, so there are 253 classes at most.
_FREQUENCY_CLASS = "int(4 * log2(df))"
_SCORE_DTYPE = "<i8"
_SEGMENT_BUNDLE_KEYS = ["segment", "bundle"]


@dataclass(frozen=True)
class Bm25:
    """BM25 in integers, with k1 in tenths and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie from 0 to 100"
            )

    @staticmethod
    def weight(df: Column, documents: int) -> Column:
        """A term's inverse document frequency in thousandths."""
        return F.floor(1000 * F.ln((2.0 * documents + 2) / (2.0 * df + 1)))

    def damping(self, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """For each document, the term frequency in thousandths that earns half the highest impact."""
        # The product can exceed 64 bits for a long text in a huge corpus, so it is taken in Python's integers.
        relative = (
            self.b_percent * documents * lengths.astype(object) // max(terms, 1)
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative)

    @staticmethod
    def impact(frequencies: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """The share of a term's weight that documents earn, in millionths."""
        thousandths = 1000 * frequencies.astype(np.int64)
        return 1_000_000 * thousandths // (thousandths + damping)


@dataclass(frozen=True)
class _Stage:
    """What the owner of some terms does with one bundle in one segment."""

    scoring: Bm25
    totals: tuple[int, int]

    def pass_on(
        self, key: tuple[pa.Scalar, ...], bundle: pa.Table, owned: pa.Table
    ) -> pa.Table:
        """The bundle with this stage's contributions in its accumulators."""
        meeting = {
            name: value.as_py() for name, value in zip(_SEGMENT_BUNDLE_KEYS, key)
        }
        rows = []
        for item_id, scores in self._accumulate(bundle, owned):
            met = np.flatnonzero(scores)
            packed = {
                "places": met.astype(PLACE).tobytes(),
                "scores": scores[met].tobytes(),
            }
            rows.append({**meeting, "item_id": item_id, **packed})
        return pa.Table.from_pylist(rows, bundle.schema)

    def select(
        self, k: int, schema: pa.Schema, bundle: pa.Table, owned: pa.Table
    ) -> pa.Table:
        """Each item's `k` leaders in this segment, once the last contributions are in."""
        doc_ids = owned["doc_ids"].drop_null()[0].values
        by_id = pc.sort_indices(doc_ids).to_numpy()
        item_ids, places, found = [], [], []
        for item_id, scores in self._accumulate(bundle, owned):
            bar = np.partition(scores, -k)[-k] if len(scores) > k else 0
            contenders = by_id[scores[by_id] >= max(bar, 1)]
            leaders = contenders[np.argsort(-scores[contenders], kind="stable")[:k]]
            item_ids += [item_id] * len(leaders)
            places += leaders.tolist()
            found += scores[leaders].tolist()
        return pa.table(
            [item_ids, doc_ids.take(pa.array(places, pa.int32())), found], schema=schema
        )

    def _accumulate(
        self, bundle: pa.Table, owned: pa.Table
    ) -> Iterator[tuple[object, np.ndarray]]:
        """Each item that has met a document of the segment, with the scores of all documents there."""
        members = owned.select(["lengths"]).drop_null()
        postings = owned.filter(owned["askers"].is_valid())
        damping = self.scoring.damping(
            get_list_values(members, "lengths", 0), *self.totals
        )
        summands = defaultdict(list)
        carried = zip(
            unpack_binary_column(bundle["places"], PLACE),
            unpack_binary_column(bundle["scores"], _SCORE_DTYPE),
        )
        for item_id, (places, scores) in zip(bundle["item_id"].to_pylist(), carried):
            summands[item_id].append((1, places, scores))
        lists = zip(
            unpack_binary_column(postings["places"], PLACE),
            unpack_binary_column(postings["frequencies"], FREQUENCY),
        )
        for askers, (places, frequencies) in zip(postings["askers"].to_pylist(), lists):
            impacts = self.scoring.impact(frequencies, damping[places])
            for asker in askers:
                summands[asker["item_id"]].append((asker["weight"], places, impacts))
        for item_id, parts in summands.items():
            scores = np.zeros(len(damping), _SCORE_DTYPE)
            for weight, places, values in parts:
                scores[places] += weight * values
            yield item_id, scores


def _count_item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per `item_id` and `term`, with its `repeats`."""
    texts = items.select(
        F.col(id_col).alias("item_id"), F.col(text_col).alias("text")
    ).where("item_id IS NOT NULL")
    terms = texts.distinct().select(
        "item_id", F.explode(extract_terms("text")).alias("term")
    )
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def _assign_stages(routes: DataFrame, stages: int) -> Column:
    """The stage of each route: the earliest whose allowance covers the accumulators of its class and all rarer ones.

    A posting opens at most one accumulator for each item that asks for its term.
    """
    loads = aggregate_by(
        routes,
        [F.expr(_FREQUENCY_CLASS)],
        met="sum(df)",
        opened="sum(df * size(askers))",
    ).collect()
    met = sum(load.met for load in loads)
    opened = {load[0]: load.opened for load in loads}
    so_far = accumulate(
        opened.get(number, 0) for number in range(max(opened, default=0) + 1)
    )
    owners = [
        sum(total * _GROWTH_FACTOR**ahead > met for ahead in range(1, stages))
        for total in so_far
    ]
    return F.get(F.lit(owners), F.expr(_FREQUENCY_CLASS))


def build_term_routes(
    asked: DataFrame,
    postings: DataFrame,
    documents: int,
    scoring: Bm25,
    stages: int,
    bundles: int,
) -> DataFrame:
    """Per `term` and `bundle`: the `stage` that owns the term, and the `askers` with the weight that each gives it."""
    terms = aggregate_by(postings, ["term"], df="sum(df)").withColumn(
        "weight", scoring.weight(F.col("df"), documents)
    )
    asker = F.struct("item_id", (F.col("repeats") * F.col("weight")).alias("weight"))
    routes = materialize(
        asked.join(terms.where("weight > 0"), "term")
        .groupBy(
            "term", "df", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle")
        )
        .agg(F.collect_list(asker).alias("askers"))
    )
    return routes.withColumn("stage", _assign_stages(routes, stages)).drop("df")


def search(
    index: InvertedIndex,
    items: DataFrame,
    k: int,
    scoring: Bm25 = Bm25(),
    id_col: str = "item_id",
    text_col: str = "text",
    stages: int = STAGES,
    bundle_items: int = BUNDLE_ITEMS,
) -> DataFrame:
    """Each item's `k` best documents with a score above 0: `item_id`, `rank` from 1, `doc_id` and `score`.

    An item counts a term as often as it repeats it, however long it is. Equal scores go by ascending document id,
    null last. An item without an id is passed over, and one whose text is null or has no known term finds nothing.
    Repeated rows count once, and different texts under one id form one item. An empty side gives no rows, and other
    columns are ignored. `stages` and `bundle_items` only shape the work.
    """
    if min(k, stages, bundle_items) < 1:
        raise ValueError("k, stages and bundle_items must be at least 1")
    configure_executors(items.sparkSession)
    asked = materialize(_count_item_terms(items, id_col, text_col))
    bundles = max(
        1, math.ceil(asked.select("item_id").distinct().count() / bundle_items)
    )
    postings = materialize(
        index.postings.join(
            broadcast_if_small(asked.select("term").distinct()), "term", "semi"
        )
    )
    routes = broadcast_if_small(
        build_term_routes(asked, postings, index.totals[0], scoring, stages, bundles)
    )
    members = index.segments.withColumn(
        "bundle", F.expr(f"explode(sequence(0L, {bundles - 1}L))")
    )

    def arrive(travelling: DataFrame, stage: int):
        lists = postings.join(routes.where(F.col("stage") == stage), "term").drop(
            "term", "df", "stage"
        )
        owned = lists.unionByName(members, allowMissingColumns=True)
        return travelling.groupBy(*_SEGMENT_BUNDLE_KEYS).cogroup(
            owned.groupBy(*_SEGMENT_BUNDLE_KEYS)
        )

    item_id = f"item_id {asked.schema['item_id'].dataType.simpleString()}"
    doc_id = f"doc_id {members.schema['doc_ids'].dataType.elementType.simpleString()}"
    accumulators = (
        f"segment bigint, bundle bigint, {item_id}, places binary, scores binary"
    )
    leaders = StructType.fromDDL(f"{item_id}, {doc_id}, score bigint")
    owner = _Stage(scoring, index.totals)
    travelling = items.sparkSession.createDataFrame([], accumulators).limit(0)
    for stage in range(stages - 1):
        travelling = arrive(travelling, stage).applyInArrow(
            partial(_Stage.pass_on, owner), accumulators
        )
    select = partial(_Stage.select, owner, k, to_arrow_schema(leaders))
    found = arrive(travelling, stages - 1).applyInArrow(select, leaders)
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
    )
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )
