"""Tests that queries with shuffles return the same rows when recomputed after executor loss."""

from collections import Counter

import pytest

from loadsweep.llm import queries


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop all cached blocks, as Spark does when executors are lost."""
    java_context = spark.sparkContext._jsc
    java_context.env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.env().executorId()
    )
    for rdd_id in java_context.getPersistentRDDs():
        java_context.env().blockManager().master().removeRdd(rdd_id, True)


def test_executor_loss_invalidates_shuffle_outputs_and_cached_blocks(spark):
    uuids_df = spark.range(20).selectExpr(
        "java_method('java.util.UUID', 'randomUUID') AS draw"
    )
    for df in (uuids_df.repartition(2, "draw"), uuids_df.filter("draw <> ''").cache()):
        rows_before = set(df.collect())
        assert set(df.collect()) == rows_before
        simulate_executor_loss(spark)
        assert rows_before.isdisjoint(df.collect())
        df.unpersist()


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbours,
        queries.simhash_groups,
        queries.url_verdicts,
        queries.source_mix,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.benchmark_matches,
    ],
)
def test_query_recomputes_same_rows_after_executor_loss(spark, tiny_data_dir, query):
    results_df = query(spark, tiny_data_dir)
    rows_before = Counter(results_df.collect())
    simulate_executor_loss(spark)
    assert rows_before and Counter(results_df.collect()) == rows_before
