"""Tests for pipelined BM25 search against brute-force scoring of every item-document pair."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from loadsweep.llm import queries
from loadsweep.llm.inverted_index import SEGMENT_DOCS, TERM_PATTERN, InvertedIndex
from loadsweep.llm.lexical_search import Bm25, search, build_term_routes
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def reference_terms(text):
    return re.findall(
        TERM_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def reference_search(docs, items, k, k1=12, b=25):
    term_counts = [
        (doc_id, Counter(reference_terms(text)))
        for doc_id, text in docs
        if reference_terms(text)
    ]
    num_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def score_term(term, counts):
        idf = math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
        length_norm = 100 - b + b * counts.total() * num_docs // total_terms
        return (
            idf * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            if term in counts
            else 0
        )

    results = []
    for item_id, text in items:
        terms = reference_terms(text)
        scores = [
            (doc_id, sum(score_term(term, counts) for term in terms))
            for doc_id, counts in term_counts
        ]
        ranked = sorted(
            (hit for hit in scores if hit[1] > 0),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0]),
        )
        results += [(item_id, rank, *hit) for rank, hit in enumerate(ranked[:k], 1)]
    return sorted(results, key=lambda row: row[:2])


def make_items(spark, items):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def generate_zipf_text(rng, num_words):
    return " ".join(f"W{int(400 ** rng.random())}," for _ in range(num_words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    # A third of the documents are duplicates, so their scores tie for every item.
    texts = [generate_zipf_text(rng, rng.randint(1, 40)) for _ in range(400)] + [
        generate_zipf_text(rng, 30)
    ] * 200
    docs = list(zip(rng.sample(range(-300, 300), 600), texts))
    index = InvertedIndex.build(
        make_documents(spark, docs).repartition(3), segment_bytes=4000
    )
    return (
        docs,
        index,
        [(n, generate_zipf_text(rng, 12)) for n in range(15)] + [(99, texts[-1])],
    )


@pytest.mark.parametrize(
    ("stages", "bundle_items", "k"), [(1, 256, 3), (4, 3, 20), (2, 5, 1000)]
)
def test_ranking_matches_reference_across_stage_counts_and_bundle_sizes(
    spark, corpus, stages, bundle_items, k
):
    docs, index, items = corpus
    results_df = search(
        index, make_items(spark, items), k, stages=stages, bundle_items=bundle_items
    )
    assert collect_tuples(results_df, "*") == reference_search(docs, items, k)


def test_bm25_parameters_are_configurable_and_validated(spark, corpus):
    docs, index, items = corpus
    results_df = search(index, make_items(spark, items), 5, Bm25(20, 75), stages=2)
    assert collect_tuples(results_df, "*") == reference_search(
        docs, items, 5, k1=20, b=75
    )
    with pytest.raises(ValueError, match="b_percent"):
        Bm25(b_percent=101)


def test_routes_each_term_to_one_stage_with_rare_terms_first(spark, corpus, capsys):
    _, index, items = corpus
    doc_freq_df = index.postings.groupBy("term").agg(F.sum("df").alias("df"))
    query_terms_df = doc_freq_df.selectExpr(
        "explode(array(1, 2, 3)) AS item_id", "term", "1 AS repeats"
    )
    routes_df = build_term_routes(
        query_terms_df, index.postings, index.totals[0], Bm25(), stages=3, bundles=2
    )
    assignments = collect_tuples(
        routes_df.join(doc_freq_df, "term").select("df", "stage", "term").distinct(),
        "*",
    )
    stages = [stage for _, stage, _ in assignments]
    assert len({term for *_, term in assignments}) == len(assignments)
    assert stages == sorted(stages) and set(stages) == {0, 1, 2}
    search(index, make_items(spark, items), 5, stages=3).explain()
    assert capsys.readouterr().out.count("FlatMapCoGroupsInArrow") == 3


@pytest.mark.parametrize("item_count", [1, 30])
def test_shuffled_accumulators_stay_within_a_third_of_the_postings(
    spark, corpus, item_count
):
    docs, index, _ = corpus
    query_terms_df = index.postings.select("term").distinct()
    query_terms_df = query_terms_df.selectExpr(
        f"explode(sequence(1, {item_count})) AS item_id", "term", "1 AS repeats"
    )
    stage_by_term = dict(
        build_term_routes(query_terms_df, index.postings, index.totals[0], Bm25(), 4, 1)
        .select("term", "stage")
        .collect()
    )
    stages_per_doc = [
        [stage_by_term[term] for term in set(reference_terms(text))] for _, text in docs
    ]
    num_shuffled = item_count * sum(3 - min(stages) for stages in stages_per_doc)
    assert 0 < num_shuffled <= sum(map(len, stages_per_doc)) / 3


def test_handles_edge_case_documents_and_items(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one two"),
        (7, "One_two"),
        (7, "One_two"),
        (8, prose(0, 30_000) + " İ"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "ONE one, unheard"),
        (8, "ärger İ"),
        (9, prose(0, 300)),
    ]
    index = InvertedIndex.build(make_documents(spark, docs), segment_bytes=50)
    query_items = [*items, items[6], (None, "one"), (10, "one"), (10, "two")]
    assert collect_tuples(
        search(index, make_items(spark, query_items), 4), "*"
    ) == reference_search(docs, [*items, (10, "one two")], 4)
    assert search(index, make_items(spark, []), 4, stages=2).isEmpty()


@pytest.mark.parametrize("texts", [[], [None, "..."]])
def test_corpus_without_terms_returns_no_rows(spark, texts):
    assert search(
        InvertedIndex.build(make_documents(spark, texts)),
        make_items(spark, [(1, "a")]),
        3,
        stages=2,
    ).isEmpty()


def test_persisted_index_supports_string_ids_and_caps_documents_per_segment(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    docs = session.range(70_000, numPartitions=1).selectExpr(
        "concat('d', id) AS url", "concat('x ', id) AS body"
    )
    InvertedIndex.build(docs, str(tmp_path / "index"), "url", "body")
    index = InvertedIndex(spark, str(tmp_path / "index"))
    assert index.segments.selectExpr("max(size(doc_ids))").first()[0] == SEGMENT_DOCS
    results_df = search(
        index,
        make_df(spark, "item_id string, text string", [("q", "69999 x")]),
        5,
        stages=2,
    )
    assert collect_tuples(results_df, "item_id", "doc_id") == [("q", "d69999")]


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.BENCHMARK_MATCHES_SQL).to_arrow_table()
    results_df = queries.benchmark_matches(spark, data_dir)
    assert [dtype for _, dtype in results_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(results_df, expected)
