"""Tests for vantage-point tree search against brute-force nearest neighbours."""

import numpy as np
import pytest

from loadsweep.llm import neighbours, queries, vp_tree
from tests.builders import make_df
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_tuples, collect_task_metrics

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    results = []
    for query_id in sorted(query_ids):
        query_vector = np.array(vectors[query_id], float)
        ranked = sorted(
            (-float(query_vector @ np.array(vector, float)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("kind", ["uneven lengths", "ties", "a third are copies"])
def test_relaxation_of_one_is_exact_across_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(600, 4)) * rng.lognormal(size=(600, 1))).astype(
        np.float32
    )
    if kind == "ties":
        matrix = rng.integers(1, 4, matrix.shape).astype(np.float32)
    elif kind == "a third are copies":
        matrix[::3] = 9 * matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, list(vectors.items()))
    index = neighbours.build_index(embeddings_df, shard_components=800, leaf_size=8)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    results_df = neighbours.search(
        index, queries_df, 7, relaxation=1, block_components=100, host_bytes=300
    )
    expected = brute_force_neighbours(vectors, range(-100, 500, 10), 7)
    num_shards, max_shard_size, num_indexed = index.selectExpr(
        "count(*)", "max(size(ids))", "sum(size(ids))"
    ).first()
    assert num_shards >= 3 and max_shard_size <= 240 and num_indexed == 600
    assert collect_tuples(results_df, "*") == [
        (*keys, pytest.approx(score, rel=1e-12)) for *keys, score in expected
    ]


def test_prunes_distant_shards_and_does_not_replicate_trees_per_query_block(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(5)
    matrix = (
        rng.normal(size=(20, 32))[np.arange(6000) % 20] + rng.normal(0, 0.1, (6000, 32))
    ).astype(np.float32)
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, list(enumerate(matrix.tolist())))
    index = neighbours.build_index(embeddings_df, shard_components=32_000)
    queries_df = embeddings_df.filter("vec_id % 21 = 0")
    streamed_dfs = []
    original_stream_past = neighbours.stream_past
    actual_pairs = []
    monkeypatch.setattr(
        neighbours,
        "stream_past",
        lambda *args: streamed_dfs.append(args[1]) or original_stream_past(*args),
    )

    def run_search():
        actual_pairs.extend(
            collect_tuples(
                neighbours.search(index, queries_df, 20, block_components=320),
                "query_id",
                "vec_id",
            )
        )

    assert (
        collect_task_metrics(spark, tmp_path / "events", run_search)["bytes_shuffled"]
        < 3.5 * matrix.nbytes
    )
    assert (
        index.count() >= 20
        and streamed_dfs[-1].selectExpr("sum(size(shards))").first()[0]
        < queries_df.count()
    )
    expected_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            dict(enumerate(matrix)), range(0, 6000, 210), 20
        )
    }
    assert len(expected_pairs.intersection(actual_pairs)) >= 0.9 * len(expected_pairs)


def test_higher_relaxation_reduces_comparisons(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(4000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = vp_tree.VpTree.build(np.arange(4000), vectors, 32)
    original_offer = vp_tree._TopKCandidates.offer
    comparison_counts = []

    def count_and_offer(top_k, query_indices, ids, leaf):
        comparison_counts[-1] += len(query_indices) * len(ids)
        original_offer(top_k, query_indices, ids, leaf)

    monkeypatch.setattr(vp_tree._TopKCandidates, "offer", count_and_offer)
    results = []
    for relaxation in (1, 2, 8):
        comparison_counts.append(0)
        results.append(
            set(zip(*tree.search(np.arange(100), vectors[:100], 10, relaxation)[:2]))
        )
    assert (
        100 * 4000 / 4
        > comparison_counts[0]
        > comparison_counts[1]
        > comparison_counts[2]
    )
    assert len(results[0] & results[1]) >= 0.9 * len(results[0])


@pytest.mark.parametrize(("dimension", "longest"), [(4, 1), (32, 1), (32, 1000)])
def test_recall_holds_when_vector_norms_vary(spark, dimension, longest):
    rng = np.random.default_rng(3)
    matrix = (
        rng.normal(size=(4000, dimension)) * rng.lognormal(0, 0.5, (4000, 1))
    ).astype(np.float32)
    matrix[1] *= longest
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, list(enumerate(matrix.tolist())))
    results_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 40 = 0"),
        20,
    )
    expected_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            dict(enumerate(matrix)), range(0, 4000, 40), 20
        )
    }
    assert len(
        expected_pairs.intersection(collect_tuples(results_df, "query_id", "vec_id"))
    ) >= 0.9 * len(expected_pairs)


def test_ignores_zero_and_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        *[(10, [1.0, 0.0])] * 2,
        (11, [-2.0, 5.0]),
        (12, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(make_df(spark, EMBEDDING_SCHEMA, rows))
    index = neighbours.build_index(embeddings_df)
    assert collect_tuples(neighbours.search(index, embeddings_df, 20), "*") == [
        (10, 1, 11, -2),
        (11, 1, 10, -2),
    ]
    assert neighbours.search(index, embeddings_df.limit(0), 20).isEmpty()
    assert neighbours.search(
        neighbours.build_index(embeddings_df.limit(0)), embeddings_df, 20
    ).isEmpty()


def test_default_search_reaches_90_percent_recall(spark, large_data_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in table(large_data_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    results_df = queries.nearest_neighbours(spark, large_data_dir)
    expected_df = make_df(
        spark, "query_id bigint, rank int, vec_id bigint, score double", expected
    )
    assert results_df.dtypes == expected_df.dtypes
    assert neighbours.recall(results_df, expected_df) >= 0.9
    assert neighbours.recall(expected_df.filter("rank <= 5"), expected_df) == 0.25
