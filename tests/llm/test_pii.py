"""Test PII patterns against reference regexes, the network against path enumeration, and the tagger on unseen values.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import random
import re
from hashlib import sha256
from itertools import groupby, product

import numpy as np
import pytest

from loadsweep.llm import queries
from loadsweep.llm.pii import detection, examples, network, patterns
from loadsweep.llm.pii.tagger import MARGIN, WINDOW, Tagger
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    prose,
    table,
)
from tests.llm.gradients import assert_gradients
from tests.support import collect_tuples

UNVERIFIABLE_PII = {
    "card": "4539148803436467",
    "phone": "(202) 555-0142",
    "email": "maria [at] example [dot] org",
    "secret": "3f9a1c7e5b2d48f0a6c3e9b17d5f20a4",
}


def reference_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                int(d)
                for n, digit in enumerate(get_digits(value)[::-1])
                for d in str(digit * (1 + n % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(get_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    return Tagger.fit(examples.generate_synthetic_examples(prose(0, 500).split()))


def test_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    parts = [
        "4",
        "0",
        "12",
        "255",
        "256",
        "1111 ",
        ".",
        ".1.",
        "-",
        " ",
        "+1",
        "(",
        "@",
        "a",
        "b.c",
        "é",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert patterns.find_pattern_spans(text) == reference_spans(text)
        seen_kinds.update(span.kind for span in patterns.find_pattern_spans(text))
    assert seen_kinds == set(patterns.PATTERN_KINDS)


def test_patterns_scan_long_character_runs_in_linear_time():
    assert (
        patterns.find_pattern_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1") == []
    )


def compute_path_scores(emissions, transitions):
    paths = np.array(list(product(range(len(transitions)), repeat=len(emissions))))
    return paths, emissions[np.arange(len(emissions)), paths].sum(1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)


def test_gradients_and_viterbi_decoding_match_path_enumeration():
    rng = np.random.default_rng(1)
    weights = {
        name: w + rng.normal(0, 0.5, w.shape)
        for name, w in network.init_weights(rng, 4, 3).items()
    }
    codes = rng.integers(6, size=(5, 2))
    tags = rng.integers(3, size=(5, 2))

    def score_all_paths():
        emissions = network.compute_emissions(weights, codes)
        return [
            compute_path_scores(emissions[:, :, window], weights["transitions"])
            for window in range(2)
        ]

    def compute_loss():
        windows = zip(score_all_paths(), tags.T)
        return (
            sum(
                np.logaddexp.reduce(s) - s[(paths == gold_tags).all(1)][0]
                for (paths, s), gold_tags in windows
            )
            / codes.size
        )

    assert_gradients(weights, network.gradients(weights, codes, tags), compute_loss)
    transitions = weights["transitions"]
    decoded = network.viterbi_backtrack(
        network.viterbi_forward(network.compute_emissions(weights, codes), transitions),
        transitions,
        np.zeros(2, int),
    )
    assert decoded.T.tolist() == [
        paths[(s + transitions[paths[:, -1], 0]).argmax()].tolist()
        for paths, s in score_all_paths()
    ]


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    held_out = examples.generate_synthetic_examples(prose(1, 500).split(), 1000, seed=9)
    expected = {
        (n, *span) for n, example in enumerate(held_out) for span in example.spans
    }
    predicted = {
        (n, *span)
        for n, spans in enumerate(tagger.tag([example.text for example in held_out]))
        for span in spans
    }
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_windowed_decoding_matches_full_text_decoding(tagger):
    text = " ".join(
        f"{prose(n, 3 + n % 50)} {value}"
        for n, value in enumerate([*UNVERIFIABLE_PII.values()] * 15)
    )
    codes = np.frombuffer(text.center(len(text) + 2 * MARGIN).encode(), np.uint8)[
        :, None
    ]
    transitions = tagger.weights["transitions"]
    viterbi_scores = network.viterbi_forward(
        network.compute_emissions(tagger.weights, codes), transitions
    )
    tags = network.viterbi_backtrack(viterbi_scores, transitions, np.zeros(1, int))[
        MARGIN:-MARGIN, 0
    ]
    runs = [
        (tag, [pos for pos, _ in run])
        for tag, run in groupby(enumerate(tags), key=lambda pair: pair[1])
        if tag
    ]
    assert len(text) > 20 * WINDOW and len(runs) >= 60
    assert tagger.tag([text]) == [
        [(tagger.kinds[tag - 1], run[0], run[-1] + 1) for tag, run in runs]
    ]


def test_minimum_span_sizes_are_configurable(tagger):
    texts = [f"call {UNVERIFIABLE_PII['phone']} today"]
    assert [
        len(detection.detect_pii(texts, tagger, min_sizes)[0])
        for min_sizes in ({}, {"phone": (15, 0)})
    ] == [1, 0]


@pytest.mark.parametrize("kind", UNVERIFIABLE_PII)
def test_spans_are_not_split_at_window_boundaries(tagger, kind):
    value = UNVERIFIABLE_PII[kind]
    boundary = WINDOW - 2 * MARGIN
    starts = range(boundary - len(value) - 3, boundary + 4)
    # The card regex greedily consumes the trailing year, so it misses the card.
    suffix = f"2031 {prose(3)}" if kind == "card" else prose(3)
    texts = [f"{prose(2, 200)[: start - 2]}s {value} {suffix}" for start in starts]
    assert detection.detect_pii(texts, tagger) == [
        [(kind, start, start + len(value), False)] for start in starts
    ]


def test_consecutive_windows_are_decoded_as_one_sequence(tagger):
    phrase = f"call {UNVERIFIABLE_PII['phone']} today "
    expected = [
        ("phone", n * len(phrase) + 5, n * len(phrase) + 19) for n in range(200)
    ]
    assert tagger.tag([phrase * 200, "", phrase * 30]) == [expected, [], expected[:30]]


def test_no_false_positives_on_ordinary_text_and_numbers(tagger):
    numeric_text = "On 2024-03-17 at 10:45, version 2.10.3 cost $1,299.00, up 15% from 1998-2004 (see p. 12, table 3)."
    texts = [
        numeric_text,
        prose(4, 20_000),
        prose(5, 2000).upper(),
        "漢字のテキスト。" * 200,
        *EDGE_CASE_TEXTS[1:],
    ]
    assert not any(detection.detect_pii(texts, tagger))


def test_rejects_card_with_invalid_check_digit(tagger):
    text = f"{prose(7)} order 4539148803436468 {prose(8)}"
    assert [span.kind for span in tagger.tag([text])[0]] == ["card"]
    assert detection.detect_pii([text], tagger) == [[]]


def test_masked_text_has_no_remaining_pattern_matches(tagger):
    values = [
        "10.0.0.1",
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (202) 555-0142",
        "a@b.example",
    ]
    texts = [
        f"see {sep.join(triple)} now"
        for triple in product(values, repeat=3)
        for sep in ("", " ", "-", ".")
    ]
    for text, findings in zip(texts, detection.detect_pii(texts, tagger)):
        masked = detection.mask_text(text, findings)
        assert (
            not reference_spans(masked)
            and masked.startswith("see ")
            and masked.endswith(" now")
        )


def test_masks_chain_of_overlapping_matches_in_linear_time():
    text = "4111111111111111.10.0.0.1 " * 20_000
    findings = [
        detection.Finding(*span, True) for span in patterns.find_pattern_spans(text)
    ]
    assert detection.mask_text(text, findings) == "[CARD].[IP] "


def test_masks_entire_secret_containing_a_card_match(tagger):
    text = f'{prose(9)} token = "3f9a1c7e5b2d4222222222222c3e9b17d5f20a4b" {prose(10)}'
    (findings,) = detection.detect_pii([text], tagger)
    assert [(finding.kind, finding.by_pattern) for finding in findings] == [
        ("card", True),
        ("secret", False),
    ]
    assert (
        detection.mask_text(text, findings)
        == f'{prose(9)} token = "[SECRET]" {prose(10)}'
    )


def test_learns_custom_pii_kinds_from_annotated_texts(spark):
    def make_example(n):
        prefix = f"{prose(n, 1 + n % 4).title()} Dr. "
        name = prose(n + 9000, 2).title()
        return f"{prefix}{name} {prose(n + 5000, 3)}", [
            ("name", len(prefix), len(prefix) + len(name))
        ]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    annotated_df = make_df(spark, schema, list(map(make_example, range(1, 1000))))
    name_tagger = Tagger.fit(
        examples.sample_annotated_examples(annotated_df, kinds=["name"])
    )
    texts, spans = zip(*map(make_example, range(1000, 1200)))
    predicted = detection.detect_pii(texts, name_tagger)
    assert (
        sum(
            findings == [(*expected, False)]
            for findings, (expected,) in zip(predicted, spans)
        )
        >= 190
    )
    assert "Dr. [NAME] " in detection.mask_text(texts[0], predicted[0])


def test_annotated_texts_are_chunked_into_examples(spark):
    text = f"{'x' * 75} a@b.example {'y' * 100}"
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    annotated_df = make_df(
        spark, schema, [(text, [("email", 76, 87), ("other", 0, 9)]), ("unread", None)]
    )
    chunks = examples.sample_annotated_examples(annotated_df)
    assert len(chunks) == 3
    assert sorted(
        passage[start:end] for passage, spans in chunks for _, start, end in spans
    ) == ["a@b.", "example"]
    assert Tagger.fit(chunks, steps=2).tag([]) == []


def test_masks_rows_with_pii_and_leaves_other_rows_unchanged(spark, tagger):
    long_text = prose(6, 100_000)
    masked_by_text = {
        "😀 a@b.example, 10.0.0.1 or +1 (202) 555-0142.": "😀 [EMAIL], [IP] or [PHONE].",
        "both root@10.0.0.1 at once": "both [EMAIL] at once",
        f"{long_text} 4111 1111 1111 1111 and {UNVERIFIABLE_PII['secret']}": f"{long_text} [CARD] and [SECRET]",
    }
    texts = [*EDGE_CASE_TEXTS, *masked_by_text, *masked_by_text]
    masked_df = detection.mask_personal_data(make_documents(spark, texts), tagger)
    assert collect_tuples(masked_df, "doc_id", "text") == [
        (n, masked_by_text.get(text, text)) for n, text in enumerate(texts)
    ]
    assert preserves_conflicting_columns(masked_df)
    assert collect_tuples(
        detection.find_personal_data(make_documents(spark, [None, ""]), tagger), "spans"
    ) == [([],), ([],)]
    assert detection.find_personal_data(make_documents(spark, []), tagger).isEmpty()


def test_query_keeps_pattern_spans_and_adds_only_long_hex_or_digit_spans(
    spark, data_dir
):
    texts, extra_values = {
        row["doc_id"]: row["text"] or "" for row in table(data_dir, "documents")
    }, []
    rows = collect_tuples(queries.personal_data(spark, data_dir), "*")
    for doc_id, *counts, digest, spans in rows:
        pattern_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in patterns.PATTERN_KINDS
        ]
        assert digest == sha256(",".join(pattern_spans).encode()).hexdigest()
        assert set(pattern_spans) <= set(spans.split(","))
        tagger_spans = [
            span.split(":")
            for span in spans.split(",")
            if span and span not in pattern_spans
        ]
        extra_values += [
            texts[doc_id][int(start) : int(end)] for _, start, end in tagger_spans
        ]
    assert len(rows) == len(texts)
    assert extra_values and all(
        re.fullmatch("[0-9A-Fa-f ]{16,}", value) for value in extra_values
    )
