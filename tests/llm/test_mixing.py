"""Tests for source mixing: water-filling allocation and sampling to per-source targets."""

import random

import pytest
from pyspark.sql import functions as F

from loadsweep.frames import aggregate_by
from loadsweep.llm import mixing, queries
from loadsweep.llm.words import word_count
from tests.builders import make_df
from tests.llm.corpus import make_documents, preserves_conflicting_columns, prose, table
from tests.support import collect_tuples


def compute_targets(spark, sizes, config):
    sources_df = make_df(
        spark, "source string, source_size bigint", list(sizes.items())
    )
    return dict(
        collect_tuples(
            mixing.compute_source_targets(sources_df, config), "source", "target"
        )
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # B, a, é and null have weights 5, 2, 1 and 5. Capping B pushes a over its cap; capping a does the same to é.
    sizes = {"B": 10, "a": 70, "é": 42, None: 878}
    assert compute_targets(spark, sizes, queries.TRAINING_MIX) == pytest.approx(
        {"B": 30, "a": 210, "é": 126, None: 634}
    )


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_reference_water_filling(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{n:02}": int(rng.lognormvariate(5, 2)) for n in range(25)}
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sizes)}
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        level = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if level * weights[source] > 3 * sizes[source]
            }
        ):
            break
        capped |= newly_capped
    expected = capped | {source: level * weights[source] for source in uncapped}
    assert capped and compute_targets(
        spark, sizes, queries.TRAINING_MIX
    ) == pytest.approx(expected)


def test_unlisted_sources_get_zero_target_and_budget_above_caps_is_unused(spark):
    weights = mixing.listed_weights(
        make_df(spark, "source string, weight int", [("a", 1), (None, 3), ("gone", 9)])
    )
    sizes = {"a": 10, None: 20, "unlisted": 70}
    assert compute_targets(spark, sizes, mixing.MixConfig(weights, budget=0.2)) == {
        "a": 5,
        None: 15,
        "unlisted": 0,
    }
    assert compute_targets(spark, sizes, mixing.MixConfig(weights, max_epochs=1.5)) == {
        "a": 15,
        None: 30,
        "unlisted": 0,
    }


def test_sample_meets_target_and_depends_on_seed_not_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 2 else f"s{n % 7}", int(rng.lognormvariate(4, 1)))
        for n in range(12_000)
    ]
    docs = make_df(spark, "doc_id bigint, source string, size bigint", rows)

    def sample(df, seed):
        config = mixing.MixConfig(mixing.cyclic_weights([5, 2, 1]), seed=seed)
        return mixing.with_copy_counts(df, F.col("size"), config).select(
            "doc_id", "source", "size", "mix.*"
        )

    baseline_df = sample(docs, 1)
    errors_df = aggregate_by(
        baseline_df,
        ["source"],
        miss="abs(sum(size * copies) - max(target))",
        spread="max(copies) - min(copies)",
    )
    assert all(
        error <= 5 and spread <= 1
        for error, spread in collect_tuples(errors_df, "miss", "spread")
    )
    assert collect_tuples(baseline_df, "doc_id", "copies") == collect_tuples(
        sample(docs.repartition(5), 1), "doc_id", "copies"
    )
    assert collect_tuples(baseline_df, "doc_id", "copies") != collect_tuples(
        sample(docs, 2), "doc_id", "copies"
    )


def max_relative_error(spark, doc_specs, budget):
    """Return the maximum relative target error over 30 sources, each built from `doc_specs` of (id, size, repeats)."""
    rows = [
        (doc_id and 1000 * source + doc_id, str(source), size)
        for source in range(30)
        for doc_id, size, repeats in doc_specs
        for _ in range(repeats)
    ]
    docs = make_df(spark, "doc_id bigint, source string, size bigint", rows)
    mixed_df = mixing.with_copy_counts(
        docs, F.col("size"), mixing.MixConfig(mixing.cyclic_weights([1]), budget)
    )
    errors_df = aggregate_by(
        mixed_df, ["source"], miss="abs(sum(size * mix.copies) / max(mix.target) - 1)"
    )
    return errors_df.select(F.max("miss")).first()[0]


@pytest.mark.parametrize("budget", [0.15, 0.5, 0.85])
def test_meets_targets_despite_large_document_and_heavily_duplicated_row(spark, budget):
    doc_specs = [(1, 3000, 1), (2, 15, 200), *((n, 10, 1) for n in range(3, 403))]
    assert max_relative_error(spark, doc_specs, budget) < 0.005


def test_rows_with_null_ids_are_sampled_individually(spark):
    assert (
        max_relative_error(spark, [(None, size, 1) for size in range(1, 300)], 0.5)
        < 0.005
    )


def test_query_meets_targets_for_equal_length_documents_with_null_ids(spark, tmp_path):
    rows = [(None, prose(n), None, "ab"[n % 2]) for n in range(200)]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sources_df = aggregate_by(
        queries.source_mix(spark, str(tmp_path)),
        ["source"],
        share="sum(taken) / max(target)",
    )
    assert collect_tuples(sources_df, "share") == [(pytest.approx(1, abs=0.01),)] * 2


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    rows = [
        (1, "w w", None, "a"),
        (1, "w w", None, "a"),
        (2, None, None, "a"),
        (3, " ", None, "b"),
    ]
    docs = make_documents(spark, [*rows, (None, "w " * 200_000, None, None)])
    mixed_df = mixing.mix_sources(docs, word_count("text"), queries.TRAINING_MIX)
    assert collect_tuples(mixed_df.groupBy("doc_id").count(), "*") == [
        (None, 1),
        (1, 6),
        (2, 3),
    ]
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(mixed_df)
    assert mixing.mix_sources(
        docs.limit(0), word_count("text"), queries.TRAINING_MIX
    ).isEmpty()


def test_query_allocates_budget_equal_to_corpus_size(spark, data_dir):
    sizes = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in table(data_dir, "documents")
    }
    mixed_df = queries.source_mix(spark, data_dir)
    assert dict(collect_tuples(mixed_df, "doc_id", "size")) == sizes
    assert mixed_df.filter("taken > 3 * size").isEmpty()
    source_totals = collect_tuples(
        aggregate_by(mixed_df, ["source"], target="max(target)", taken="sum(taken)"),
        "target",
        "taken",
    )
    assert sum(target for target, _ in source_totals) == pytest.approx(
        sum(sizes.values())
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.05)
        for target, sampled_size in source_totals
    )
