"""Detect and mask PII in every document of a DataFrame, without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.llm.pii.examples import LOOK_ALIKE
from loadsweep.llm.pii.patterns import (
    PATTERN_KINDS,
    Span,
    extract_digits,
    is_card,
    find_pattern_spans,
)
from loadsweep.llm.pii.tagger import Tagger
from loadsweep.llm.tasks import map_texts

_BATCH_BYTES = 2 * 1024 * 1024
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)

SizeThresholds = Mapping[str, tuple[int, int]]
"""Minimum character and digit counts, by kind, for a tagger span to be accepted. Pattern matches are exempt."""

MIN_SIZES: SizeThresholds = {
    "email": (8, 0),
    "ip": (12, 4),
    "phone": (10, 9),
    "secret": (12, 1),
}
# A run of digits and separators. No IP address, card or phone number extends beyond such a run.
_NUMBER_RUN = re.compile(r"\+?[0-9][0-9 ().+-]*[0-9]")


class Finding(NamedTuple):
    """A detected span, and whether it came from a pattern rather than the tagger."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _is_plausible(kind: str, value: str, min_sizes: SizeThresholds) -> bool:
    if kind == LOOK_ALIKE:
        return False
    # The network cannot compute a check digit, so it would classify every order number of that length as a card.
    if kind == "card":
        return is_card(value)
    min_chars, min_digits = min_sizes.get(kind, (1, 0))
    has_required_symbol = kind != "email" or any(
        symbol in value.lower() for symbol in ("@", "[at]", "(at)")
    )
    return (
        len(value) >= min_chars
        and len(extract_digits(value)) >= min_digits
        and has_required_symbol
    )


def _is_new(kind: str, pattern_mask: bytearray) -> bool:
    """Return whether a tagger span adds to the pattern matches, given which of its characters they cover.

    Kinds without a pattern may partly overlap a match, because part of a secret can match as a card.
    """
    return 1 not in pattern_mask if kind in PATTERN_KINDS else 0 in pattern_mask


def _merge_findings(
    text: str,
    tagger_spans: Sequence[Span],
    kinds: Sequence[str],
    min_sizes: SizeThresholds,
) -> list[Finding]:
    """Merge all pattern matches with the tagger spans that are new and plausible."""
    findings = [Finding(*span, True) for span in find_pattern_spans(text)]
    if tagger_spans:
        pattern_mask = bytearray(len(text))
        for _, start, end, _ in findings:
            pattern_mask[start:end] = b"\1" * (end - start)
        findings += [
            Finding(kind, start, end, False)
            for kind, start, end in tagger_spans
            if _is_new(kind, pattern_mask[start:end])
            and _is_plausible(kind, text[start:end], min_sizes)
        ]
    return sorted(
        findings, key=lambda finding: (kinds.index(finding.kind), finding.start)
    )


def detect_pii(
    texts: Sequence[str], tagger: Tagger, min_sizes: SizeThresholds = MIN_SIZES
) -> list[list[Finding]]:
    """Return the PII findings for each text, ordered by `tagger.kinds` and then by start offset."""
    return [
        _merge_findings(text, spans, tagger.kinds, min_sizes)
        for text, spans in zip(texts, tagger.tag(texts))
    ]


def _placeholder(kind: str) -> str:
    return f"[{kind.upper()}]"


def _mask_if_personal(run: re.Match) -> str:
    spans = find_pattern_spans(run[0])
    return _placeholder(spans[0].kind) if spans else run[0]


def mask_text(text: str, findings: Sequence[Finding]) -> str:
    """Replace each finding with a placeholder such as `[EMAIL]`. Overlapping findings share the first placeholder.

    A value that failed validation because it adjoined another can become a valid match once that one is masked. Its
    whole numeric run is then masked too, so the patterns find nothing in the result.
    """
    parts, position = [], 0
    for kind, start, end, _ in sorted(
        findings, key=lambda finding: (finding.start, -finding.end)
    ):
        if start >= position:
            parts += [text[position:start], _placeholder(kind)]
        position = max(position, end)
    return _NUMBER_RUN.sub(_mask_if_personal, "".join([*parts, text[position:]]))


def find_personal_data(
    docs: DataFrame,
    tagger: Tagger,
    text_col: str = "text",
    output_col: str = "spans",
    min_sizes: SizeThresholds = MIN_SIZES,
) -> DataFrame:
    """Add an array of `Finding`s for each full text, with code point offsets, ordered by `tagger.kinds` and start.

    Spans of different kinds may overlap. A tagger span that overlaps a pattern match is kept only if it extends beyond
    the match and its kind has no pattern. An empty `min_sizes` disables the size thresholds.

    Null and empty texts have no findings, and long texts are processed in windows. Duplicate rows are preserved, empty
    input gives empty output, and an existing `output_col` is overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            detect_pii(texts.to_pylist(), tagger, min_sizes),
            pa.list_(_FINDING_ARROW_TYPE),
        )

    return docs.withColumn(
        output_col,
        map_texts(
            docs.sparkSession, detect_batch, text_col, _FINDINGS_SCHEMA, _BATCH_BYTES
        ),
    )


def mask_personal_data(
    docs: DataFrame,
    tagger: Tagger,
    text_col: str = "text",
    min_sizes: SizeThresholds = MIN_SIZES,
) -> DataFrame:
    """Replace the PII that `find_personal_data` detects with placeholders, in texts of any length.

    Texts without findings are unchanged, including null and empty ones. All rows, including duplicates, and all other
    columns are preserved. Empty input gives empty output.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        results = zip(strings, detect_pii(strings, tagger, min_sizes))
        return pa.array(
            [
                mask_text(text, findings) if findings else None
                for text, findings in results
            ],
            pa.string(),
        )

    masked_text = map_texts(
        docs.sparkSession, mask_batch, text_col, "string", _BATCH_BYTES
    )
    return docs.withColumn(text_col, F.coalesce(masked_text, text_col))
