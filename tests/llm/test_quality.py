"""Test quality metrics against a reference implementation and cutoffs against the binomial distribution."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from loadsweep.llm import quality, queries
from loadsweep.llm.quality import QualityPolicy
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    prose,
    table,
)
from tests.support import collect_tuples, collect_task_metrics

LABEL_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " \n", "ab\t"], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    at_repetition_limit = f"a b c d e {prose(1, 40)} a b c d e"
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        at_repetition_limit,
        prose(2, 150_000) + " x y z" * 3,
        "same " * 100_000,
    ]
    metrics_df = quality.compute_quality_metrics(
        make_documents(spark, texts), QualityPolicy()
    )
    assert collect_tuples(metrics_df, "doc_id", *COUNT_COLUMNS, "base_failed") == [
        (n, *reference_counts(t)) for n, t in enumerate(texts)
    ]


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 59), (1, 10), (3, 200), (10, 10), (900, 20_000)]
    cdf = quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    cdf_df = make_df(spark, "k bigint, n bigint", cases).withColumn("p", cdf)
    exact = [
        float(Fraction(sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n))
        for k, n in cases
    ]
    assert [p for _, p in collect_tuples(cdf_df, "k", "p")] == pytest.approx(
        exact, rel=1e-9
    )


def calibrate_on_strata(spark, **strata):
    """Calibrate cutoffs for strata given as lists of (document count, label, severity) tuples."""
    docs = [
        (name, label, severity)
        for name, groups in strata.items()
        for n, label, severity in groups
        for _ in range(n)
    ]
    schema = "doc_id bigint, stratum string, quality int, severity double, base_failed boolean"
    metrics_df = make_df(
        spark, schema, [(n, *doc, False) for n, doc in enumerate(docs)] * 2
    )
    cutoffs = quality.calibrate_cutoffs(
        metrics_df,
        metrics_df.select("doc_id", "quality"),
        QualityPolicy(cutoffs=(1, 2, 4)),
    )
    return collect_tuples(cutoffs, "stratum", "cutoff")


def test_calibration_requires_minimum_sample_size(spark):
    # With zero false rejections, significance requires 59 labels: 0.95^58 > 0.05 > 0.95^59.
    assert (
        calibrate_on_strata(spark, a=[(58, 1, 0.5), (9, 0, 1.5), (9, None, 0.5)]) == []
    )
    assert calibrate_on_strata(
        spark, a=[(59, 1, 0.5), (9, 0, 1.5)], b=[(58, 1, 1)]
    ) == [("a", 1)]


def test_cutoffs_match_brute_force_per_stratum(spark):
    rng = random.Random(4)
    severities = (0.5, 1.5, 3, 9)

    def make_stratum(num_good):
        return [
            (num_good, 1, 0.5),
            *(
                (rng.randrange(5), label, severity)
                for label in (0, 1)
                for severity in severities
            ),
        ]

    def reference_cutoff(groups, alpha):
        def count(label, predicate):
            return sum(
                n
                for n, group_label, severity in groups
                if group_label == label and predicate(severity)
            )

        num_good, error_counts = count(1, bool), {}
        for cutoff in (1, 2, 4):
            rejected = count(1, lambda severity: severity > cutoff)
            if (
                Fraction(
                    sum(
                        comb(num_good, i) * 19 ** (num_good - i)
                        for i in range(rejected + 1)
                    ),
                    20**num_good,
                )
                <= alpha
            ):
                error_counts[cutoff] = rejected + count(
                    0, lambda severity: severity <= cutoff
                )
        tied = [
            cutoff
            for cutoff, errors in error_counts.items()
            if errors == min(error_counts.values())
        ]
        return tied and tied[len(tied) // 2]

    strata = {
        f"s{n:02}": make_stratum(num_good)
        for n, num_good in enumerate([5, 30, *range(70, 500, 30)])
    }
    expected = [
        (name, cutoff)
        for name, groups in strata.items()
        if (cutoff := reference_cutoff(groups, 0.05 / 15))
    ]
    assert 3 < len(expected) < 15 and len({cutoff for _, cutoff in expected}) > 1
    assert calibrate_on_strata(spark, **strata) == expected


def test_rare_language_does_not_inherit_other_cutoffs(spark):
    common_rows = [(n, prose(n), f"x{n % 8}") for n in range(800)]
    uppercase_rows = [(n, prose(n).upper(), "rare") for n in range(800, 820)]
    docs = make_documents(
        spark, [*common_rows, *uppercase_rows, (900, prose(0).upper(), "x0")]
    )
    labels = make_df(spark, "doc_id int, quality int", [(n, 1) for n in range(820)])
    filtered_df = quality.drop_rejected(docs, labels, QualityPolicy(cutoffs=(1, 2)))
    assert collect_tuples(filtered_df, "doc_id") == collect_tuples(labels, "doc_id")


def test_text_is_not_shuffled_with_large_label_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    labels = session.range(400_000, numPartitions=1).selectExpr(
        "id AS doc_id", "1 AS quality"
    )

    def measure_shuffle(num_words):
        docs = make_documents(session, [prose(n, num_words) for n in range(100)])
        return collect_task_metrics(
            spark,
            tmp_path / str(num_words),
            lambda: quality.drop_rejected(docs, labels).collect(),
        )

    assert (
        measure_shuffle(2000)["bytes_shuffled"] - measure_shuffle(20)["bytes_shuffled"]
        < 10_000
    )


def test_calibration_applies_bonferroni_correction_across_strata(spark):
    # Four rejections out of 200 give a p-value of 0.026: below 0.05, but above 0.05 / 2.
    borderline = [(196, 1, 0.5), (4, 1, 1.5), (50, 0, 1.5), (50, 0, 3)]
    assert calibrate_on_strata(spark, a=borderline) == [("a", 1)]
    assert calibrate_on_strata(spark, a=borderline, b=[(200, 1, 3), (9, 0, 9)]) == [
        ("a", 2),
        ("b", 4),
    ]


def test_filter_handles_edge_cases_and_retains_clean_documents(spark):
    noisy_text = prose(0).replace(" ", "### ")
    clean = [(n, prose(n)) for n in range(100, 170)]
    rows = [
        *clean,
        clean[0],
        (1, None),
        (2, noisy_text),
        (3, noisy_text, "unlabelled"),
        (None, noisy_text),
        (None, prose(1)),
    ]
    docs = make_documents(spark, rows)
    labels = make_df(
        spark, LABEL_SCHEMA, [*((n, 1) for n, _ in clean), (2, 0), (None, 0)]
    )
    filtered_df = quality.drop_rejected(docs, labels)
    assert collect_tuples(filtered_df, "doc_id", "text") == [
        (None, prose(1)),
        (3, noisy_text),
        clean[0],
        *clean,
    ]
    assert filtered_df.columns == docs.columns and preserves_conflicting_columns(
        filtered_df
    )
    assert collect_tuples(
        quality.assess_quality(docs, labels.limit(0)).filter("NOT kept"), "doc_id"
    ) == [(1,)]
    assert quality.drop_rejected(docs.limit(0), labels).isEmpty()


def test_cutoffs_meet_error_bounds_on_holdout_set(spark, large_data_dir):
    docs, labels = (
        queries.read_table(spark, large_data_dir, name)
        for name in ("documents", "labels")
    )
    verdicts = quality.assess_quality(
        docs.join(labels, "doc_id", "left_semi"), labels.filter("doc_id % 2 = 0")
    )
    holdout_df = verdicts.join(labels, "doc_id").filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    retention_rates = dict(
        holdout_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05


def test_quality_verdicts_query_matches_reference(spark, tiny_data_dir):
    expected = sorted(
        (row["doc_id"], *reference_counts(row["text"]))
        for row in table(tiny_data_dir, "documents")
    )
    verdicts = queries.quality_verdicts(spark, tiny_data_dir)
    assert collect_tuples(verdicts, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert verdicts.filter("base_failed AND kept").isEmpty()
