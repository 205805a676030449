"""Test hard-negative mining with lookup tables against brute-force inner products."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadsweep.llm import bit_planes
from loadsweep.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.builders import make_df
from tests.llm.corpus import table, with_conflicting_columns
from tests.llm.test_lost_executors import simulate_executor_loss
from tests.support import collect_tuples


def reference_hard_negatives(rows, is_anchor, config=MiningConfig()):
    quantised = [
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    triplets = []
    for anchor_id, anchor_label, anchor in (
        row for row in quantised if is_anchor(row[0])
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in quantised
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id, _ in positives[: config.positives]:
            candidates = (
                row
                for row in scored
                if config.min_percent * positive_score
                <= 100 * row[0]
                <= config.max_percent * positive_score
            )
            negatives = [row for row in candidates if row[2] != anchor_label][
                : config.negatives
            ]
            triplets += [
                (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def make_embeddings(spark, rows, label_type="int"):
    return with_conflicting_columns(
        make_df(
            spark, f"vec_id bigint, kind {label_type}, embedding array<double>", rows
        )
    )


@given(
    st.integers(0, 2**32),
    st.integers(0, 20),
    st.integers(0, 20),
    st.integers(0, 28),
    st.integers(0, 28),
)
@settings(deadline=None, max_examples=200)
def test_lookup_inner_products_are_exact(
    seed, anchor_dimension, dimension, anchor_bits, bits
):
    rng = np.random.default_rng(seed)
    shared_dimension = min(anchor_dimension, dimension)
    anchors = rng.integers(
        -(2**anchor_bits), 2**anchor_bits, (3, anchor_dimension), endpoint=True
    )
    vectors = rng.integers(-(2**bits), 2**bits, (5, dimension))
    anchors[0], vectors[0] = -(2**anchor_bits), -(2**bits)
    packed = bit_planes.pack(vectors)
    actual = bit_planes.inner_products(
        bit_planes.subset_sums(anchors, len(packed)), packed
    )
    assert len(packed) <= bits + 1
    assert (
        actual.tolist()
        == (anchors[:, :shared_dimension] @ vectors[:, :shared_dimension].T).tolist()
    )


def test_sample_triplets_match_reference_before_and_after_executor_loss(
    spark, data_dir
):
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in table(data_dir, "embeddings")
    ]
    triplets_df = mine_hard_negatives(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 3 == 0
    )
    expected = reference_hard_negatives(rows, lambda vec_id: vec_id % 3 == 0)
    assert [dtype for _, dtype in triplets_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert len(expected) > 2000 and sorted(triplets_df.collect()) == expected
    simulate_executor_loss(spark)
    assert sorted(triplets_df.collect()) == expected


def test_handles_ties_duplicates_and_label_skew_across_batches_and_tasks(spark):
    rng = np.random.default_rng(0)
    config = MiningConfig(scale=2, positives=3, negatives=4, max_percent=100)
    vectors = rng.integers(-3, 4, (600, 11)) / 2
    vectors[::3] = vectors[0]
    labels = rng.choice(["hot", "hot", "a", "b", ""], 600)
    rows = list(
        zip((rng.permutation(600) - 300).tolist(), labels.tolist(), vectors.tolist())
    )
    embeddings_df = make_embeddings(spark, rows, "string")
    triplets_df = mine_hard_negatives(
        embeddings_df,
        F.col("vec_id") % 9 == 0,
        config,
        label_col="kind",
        pack_rows=7,
        host_bytes=1000,
    )
    assert collect_tuples(triplets_df, "*") == reference_hard_negatives(
        rows, lambda vec_id: vec_id % 9 == 0, config
    )


def test_score_range_is_inclusive_and_empty_for_scores_below_zero(spark):
    scores = {
        1: (0, 100),
        2: (1, 96),
        3: (1, 95),
        4: (1, 50),
        5: (1, 49),
        6: (0, 0),
        7: (1, 0),
        8: (0, -9),
        9: (1, -6),
    }
    rows = [(0, 0, [1.0])] + [
        (vec_id, label, [float(score)]) for vec_id, (label, score) in scores.items()
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings(spark, rows),
        F.col("vec_id") == 0,
        MiningConfig(scale=1),
        label_col="kind",
    )
    assert collect_tuples(triplets_df, "*") == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
        (0, 6, 1, 7, 0, 0),
    ]


def test_handles_invalid_duplicate_and_empty_input(spark):
    valid_rows = [
        (0, 0, [1e7, 1.0]),
        (1, 0, [1e7]),
        (2, 1, [9e6, -2.0, 5.0]),
        (3, 1, []),
        (4, 0, [0.0, 0.0]),
    ]
    valid_rows += [(5, 1, [6e6] + [0.5] * 3000), (6, 2, [-0.001])]
    invalid_rows = [
        (10, None, [8e6]),
        (11, 1, None),
        (12, 1, [8e6, None]),
        (13, 1, [8e6, math.nan]),
        (None, 1, [8e6]),
    ]
    invalid_rows += [(14, 1, [-math.inf]), (15, 1, [1e300]), (16, 0, [2e7])]
    duplicate_rows = [valid_rows[0], valid_rows[2], (1, 1, [8e6])]
    triplets_df = mine_hard_negatives(
        make_embeddings(spark, valid_rows + invalid_rows + duplicate_rows),
        F.lit(True),
        label_col="kind",
    )
    assert collect_tuples(triplets_df, "*") == reference_hard_negatives(
        valid_rows, lambda vec_id: True
    )
    assert mine_hard_negatives(
        make_embeddings(spark, valid_rows),
        F.lit(None).cast("boolean"),
        label_col="kind",
    ).isEmpty()
    assert mine_hard_negatives(
        make_embeddings(spark, []), F.lit(True), label_col="kind"
    ).isEmpty()


def test_rejects_min_percent_above_max_percent():
    with pytest.raises(ValueError, match="min_percent"):
        MiningConfig(min_percent=96)
