"""Tests for the byte-level language ID network: gradients and accuracy on held-out text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadsweep.llm import language_id, queries, training
from loadsweep.llm.language_id import LanguageNetwork
from tests.llm.corpus import make_documents, preserves_conflicting_columns, prose
from tests.llm.gradients import assert_gradients
from tests.support import collect_tuples

ALPHABETS = {"xa": "aeimnst", "xb": "aokprtu", "xc": "αβγδεζη"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, prose(n, 30, letters), language)
        for language, letters in ALPHABETS.items()
        for n in range(30)
    ]
    return make_documents(
        spark, [*rows, (1, "no language", None), (2, None, "xd"), (3, "12 34", "xd")]
    )


@pytest.fixture(scope="module")
def network(labelled):
    return language_id.train_language_network(labelled, steps=100)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = LanguageNetwork.fit(
        [("xa", "a"), ("xb", "b"), ("xc", "c")], filters=3, steps=0, seed=0
    )
    weights = {name: value.astype(float) for name, value in untrained.weights.items()}
    network = LanguageNetwork(untrained.languages, weights)
    windows = rng.integers(257, size=(language_id.WINDOW, 4))
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(
            training.softmax(network.scores(windows), axis=0)[labels, np.arange(4)]
        ).mean()

    assert_gradients(weights, network.gradients(windows, labels), compute_loss)


def reference_probabilities(weights, text):
    """Compute language probabilities with a naive loop over windows, kernel widths and positions."""
    stride = language_id.WINDOW - max(language_id.KERNEL_WIDTHS) + 1
    codes = list(text.encode())
    logits = 0
    for start in range(0, len(codes), stride):
        window = [
            weights["embedding"][:, code]
            for code in (codes[start:] + [256] * 999)[: language_id.WINDOW]
        ]
        max_pooled = [
            np.max(
                [
                    weights[f"filters_{width}"] @ np.concatenate(window[i : i + width])
                    for i in range(stride)
                ],
                0,
            )
            for width in language_id.KERNEL_WIDTHS
        ]
        scores = (
            weights["output"] @ np.maximum(np.concatenate(max_pooled), 0)
            + weights["bias"][:, 0]
        )
        logits += scores * len(codes[start : start + stride]) / len(codes)
    return np.exp(logits) / np.exp(logits).sum()


def test_probabilities_match_reference_forward_pass():
    untrained = LanguageNetwork.fit(
        [("xa", "a"), ("xb", "b"), ("xc", "c")], filters=3, steps=0, seed=1
    )
    texts = ["a", "é" * 62, prose(0, 99)[:125], prose(1, 1000, ALPHABETS["xc"])]
    expected = np.array(
        [reference_probabilities(untrained.weights, text) for text in texts]
    ).T
    assert untrained.probabilities(texts) == pytest.approx(expected, abs=1e-5)


def test_ties_resolve_to_first_language():
    tied_network = LanguageNetwork.fit(
        [("xb", "b"), ("Xc", "c")], filters=3, steps=0, seed=0
    )
    tied_network.weights["output"][:] = 0
    assert tied_network.predict(pa.array(["text"])).to_pylist() == [
        {"lang": "Xc", "score": 0.5}
    ]


def test_training_uses_excerpts_or_full_texts(spark, monkeypatch):
    monkeypatch.setattr(
        LanguageNetwork,
        "fit",
        lambda examples, *args: [len(text) for _, text in examples],
    )
    docs = make_documents(spark, [(1, "word " * 1000, "xa")])
    assert [
        language_id.train_language_network(docs, excerpt_chars=chars)
        for chars in (50, None)
    ] == [[50], [5000]]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    skewed_df = spark.range(20_000).withColumn(
        "kind", F.when(F.col("id") < 30, "rare").otherwise("hot")
    )

    def sample(df):
        return training.balanced_sample(
            df, F.col("kind"), F.xxhash64("id"), [F.col("id")], 200
        )

    kinds = [kind for kind, _ in sample(skewed_df)]
    assert kinds.count("rare") == 30 and 70 < kinds.count("hot") < 130
    assert sample(skewed_df) == sample(skewed_df.repartition(7))
    assert len(sample(skewed_df.limit(30).withColumn("id", F.lit(1)))) == 1


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, network):
    mostly_xb_text = (
        f"{prose(1, 2000, ALPHABETS['xa'])} {prose(1, 50_000, ALPHABETS['xb'])}"
    )
    cases = [(None, "und"), ("", "und"), ("12 ½ … 😀", "und"), (mostly_xb_text, "xb")]
    cases += [
        (prose(99, 5, letters), language) for language, letters in ALPHABETS.items()
    ] * 2
    docs = make_documents(
        spark, [(n, text, "misleading") for n, (text, _) in enumerate(cases)]
    )
    predictions_df = language_id.identify_languages(docs, network)
    rows = collect_tuples(predictions_df, "doc_id", "language.lang", "language.score")
    assert network.languages == tuple(ALPHABETS)
    assert [language for _, language, _ in rows] == [language for _, language in cases]
    assert all(
        score == 0 if language == "und" else 0.5 < score <= 1
        for _, language, score in rows
    )
    assert preserves_conflicting_columns(predictions_df)
    assert language_id.identify_languages(docs.limit(0), network).isEmpty()


@pytest.mark.parametrize(
    ("learned", "expected"), [("false", ("und", 0)), ("lang = 'xb'", ("xb", 1))]
)
def test_training_handles_zero_or_one_language(spark, labelled, learned, expected):
    network = language_id.train_language_network(labelled.filter(learned))
    assert collect_tuples(
        language_id.identify_languages(make_documents(spark, ["text"]), network),
        "language.*",
    ) == [expected]


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.predict_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    fraction, accuracy = held_out_df.selectExpr(
        f"count(*) / {labels_df.count()}", "avg(int(lang = lang_pred))"
    ).first()
    assert 0.28 < fraction < 0.38 and accuracy > 0.97
