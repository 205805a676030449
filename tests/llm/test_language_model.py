"""Tests for the sharded n-gram automaton against a dictionary-based reference model."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadsweep.llm import queries
from loadsweep.llm.backoff_automaton import NgramModel
from loadsweep.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table
from tests.support import collect_tuples

END_TOKEN = b""
SCORE_COLUMNS = ["n_tokens", "n_known", "train_tokens", "unigram_score", "score"]


class ReferenceModel:
    def __init__(self, texts, model):
        self.model = model
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.words = [token for history, token in self.counts if not history]

    def steps(self, text):
        tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        return [
            (tokens[max(0, i - self.model.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, history, token):
        history_count = self.histories[history]
        ngram_count = self.counts[history, token]
        if not history:
            return (ngram_count + 0.1) / (history_count + 0.1 * (len(self.words) + 1))
        weight = (
            self.model.max_trust * history_count / (history_count + self.model.prior)
        )
        return weight * ngram_count / max(history_count, 1) + (
            1 - weight
        ) * self.chance(history[1:], token)

    def scores(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(self.counts[(), token] > 0 for _, token in ngrams),
            self.histories[()],
            pytest.approx(
                sum(math.log10(self.chance((), token)) for _, token in ngrams), rel=1e-9
            ),
            pytest.approx(
                sum(math.log10(self.chance(*ngram)) for ngram in ngrams), rel=1e-9
            ),
        )


def generate_random_text(rng, num_words):
    return " ".join(
        rng.choice(["a", "B", "b", "c", "dd", f"rare{rng.randrange(300)}"])
        for _ in range(num_words)
    )


def test_smoothed_probabilities_sum_to_one_for_any_history():
    reference = ReferenceModel(
        [generate_random_text(random.Random(n), n) for n in range(40)], NgramModel()
    )
    for history in [
        (END_TOKEN,),
        (END_TOKEN, b"a"),
        (b"a", b"b"),
        (b"unknown", b"c"),
        (b"c", b"unknown"),
    ]:
        assert sum(
            reference.chance(history, token) for token in [*reference.words, b"unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 100), (2, 3), (4, 100)])
def test_scores_match_reference_across_blocks_shards_and_fan_outs(
    spark, order, fan_out
):
    rng = random.Random(order)
    model = NgramModel(order)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_random_text(rng, rng.randrange(30)) for _ in range(150)),
                generate_random_text(rng, 20_000),
            ]
        )
    )
    rows = sorted([*rows, rows[7], rows[9]], key=lambda row: row[0])
    reference = ReferenceModel([text for doc_id, text in rows if doc_id % 3], model)
    docs = make_documents(spark, [(None, "a b"), *rows])
    scored_df = score_documents(
        docs,
        F.col("doc_id") % 3 != 0,
        model,
        block_bytes=600,
        shard_ngrams=1000,
        fan_out=fan_out,
    )
    assert collect_tuples(scored_df, "doc_id", *SCORE_COLUMNS) == [
        (doc_id, *reference.scores(text)) for doc_id, text in [(None, "a b"), *rows]
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    docs = make_documents(spark, ["a b", None])
    assert collect_tuples(score_documents(docs, F.lit(False)), *SCORE_COLUMNS) == [
        (1, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
    ]
    assert score_documents(docs.limit(0), F.lit(True)).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}
    held_out_ids = sorted(
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        NgramModel(),
    )
    scored_df = queries.language_model_scores(spark, data_dir)
    rows = collect_tuples(scored_df.filter("held_out").drop("held_out"), "*")
    assert rows == [
        (doc_id, *reference.scores(texts[doc_id])) for doc_id in held_out_ids
    ]
    assert sum(score > unigram_score for *_, unigram_score, score in rows) > 0.9 * len(
        rows
    )
