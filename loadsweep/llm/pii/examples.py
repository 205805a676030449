"""Training data for the tagger: a bounded sample of an annotated corpus, or synthetic values in real text."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.llm import training
from loadsweep.llm.pii.patterns import KINDS, Span
from loadsweep.llm.tasks import sanitize_text

EXAMPLE_CHARS = 80
MAX_EXAMPLES = 48_000
MAX_BACKGROUND_DOCS = 2_000
BACKGROUND_CHARS = 256

# Hard negatives: values that resemble PII but are not. A separate tag lets the preceding word classify the whole span.
LOOK_ALIKE = "look-alike"

# Templates for synthetic values. Only the part within «» is labelled. # is a digit, {w} a word, {n} a name, {b} a
# number up to 255, {t} a top-level domain, and {x8}, {u8}, {l8} and {m8} are that many hex, upper-case, lower-case or
# mixed-case alphanumerics. {k} is a credential name, {h} a digest name, and {s} a key-value separator. {c} only
# resembles a digest name: a value that follows it must still be tagged as a secret.
_TEMPLATES = {
    "email": (
        "«{n}@{n}.{t}»",
        "«{n}.{n}@{n}.{t}»",
        "«{n}.##@{n}#.{n}.{t}»",
        "«{n}_{n}##@{n}.{t}»",
        "«{n} [at] {n} [dot] {t}»",
        "«{n}.{n}(at){n}.{t}»",
    ),
    "ip": (
        "«{b}.{b}.{b}.{b}»",
        "«{b}.{b}.{b}.{b}»",
        "«{x4}:{x4}:{x3}:{x4}::{x4}»",
        "«{x4}::{x3}:{x4}:{x4}:{x4}»",
    ),
    "card": (
        "«################»",
        "«################»",
        "«#### #### #### ####»",
        "«####-####-####-####»",
    ),
    "phone": (
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "«+###########»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "«### ### ####»",
        "«0# ## ## ## ##»",
        "«0## #### ####»",
        "«0#### ######»",
    ),
    "secret": (
        'token = "«{x40}»"',
        '{k}{s}"«{m32}»"',
        "{k}{s}«{x18}»",
        "{k}{s}«{x40}»",
        "{k}{s}«{m14}»",
        "{k}{s}«{m32}»",
        "«AKIA{u16}»",
        "«{x32}»",
        "{c} «{x32}»",
        "{c} {c} «{x32}»",
        "{c}{s}«{x32}»",
    ),
    LOOK_ALIKE: (
        "«{h}{s}{x32}»",
        "«{h}{s}{x40}»",
        "«{h}{s}{x64}»",
        "«commit {x40}»",
        "«{x8}-{x4}-{x4}-{x4}-{x12}»",
        "«https://{n}.{t}/{w}/{l14}/{n}»",
        "«https://{n}.{n}.{t}/{n}/{x16}/{n}.{t}»",
        "«http://{n}.{t}/{m20}»",
        "«ISBN 97#-#-###-#####-#»",
        "«ISBN #-##-######-#»",
        "«97#-#-##-######-#»",
        "«#.##############»",
        "«10.####/###.20##.##.###»",
        "«20##-##-##T##:##:##Z»",
    ),
}
_PLACEHOLDER_CHOICES = {
    "t": ("com", "org", "net", "de", "fr", "io"),
    "k": (
        "token",
        "TOKEN",
        "api_key",
        "API_KEY",
        "key",
        "password",
        "secret",
        "Bearer",
    ),
    "h": (
        "commit",
        "md5",
        "MD5",
        "md5 sum",
        "MD5 sum",
        "sha1",
        "sha256",
        "SHA-256",
        "checksum",
        "hash",
        "digest",
    ),
    "s": (" ", " ", ": ", "=", " = ", " is "),
}

# Templates for negative examples, which contain digits or symbols but no PII.
_DECOYS = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "######",
    "#.",
    "#.#",
    "#.#.",
    "#.##.#",
    "v#.#",
    "Version #.#.",
    "##%",
    "$##.##",
    "#,###",
    "#,###,###",
    "##:##",
    "##:##:##",
    "20##-##-##",
    "##/##/20##",
    "##.##.20##",
    "19##-20##",
    "(20##)",
    "[##]",
    "#th",
    "#, #, ##",
    "+##",
    "{w}=#",
    "{w}={w}",
    '{w} = "{w}"',
    "{w}-##",
    "@{w}",
    "{w}.{t}",
    "www.{n}.{t}",
    "https://{n}.{t}/{w}/###",
    "({w})",
    "{w}_{w}",
    "{w}:",
    "{w}!!",
    "{w}***",
    "{w} | {w}",
    "########",
    "##.####",
    "##-##",
    "{u2}####",
    "{u3}-20##-#####",
    "{n}#_{n}##",
    "{n}/{n}-{n}",
)

_ALPHABETS = {
    "x": string.digits + "abcdef",
    "u": string.ascii_uppercase + "234567",
    "l": string.ascii_lowercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"#|\{([a-z])([0-9]*)\}")


class Example(NamedTuple):
    """A short text with all of its PII spans labelled."""

    text: str
    spans: Sequence[Span]


def sample_annotated_examples(
    annotated_df: DataFrame,
    limit: int = MAX_EXAMPLES,
    text_col: str = "text",
    spans_col: str = "spans",
    kinds: Sequence[str] = KINDS,
) -> list[Example]:
    """Sample up to `limit` passages of `EXAMPLE_CHARS` from texts annotated with arrays of (`kind`, `start`, `end`).

    Passages with and without spans get equal quotas. Rows with null spans are treated as unannotated and skipped.
    Only the given `kinds` count as PII; add custom kinds here to train the tagger on them.
    """
    passages = F.regexp_extract_all(
        sanitize_text(text_col), F.lit(f"(?s).{{1,{EXAMPLE_CHARS}}}"), 0
    )
    passages_df = annotated_df.filter(F.col(spans_col).isNotNull()).select(
        F.col(spans_col).alias("spans"),
        F.posexplode(passages).alias("number", "passage"),
    )
    offset = F.col("number") * EXAMPLE_CHARS
    pii_spans = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    passage_spans = F.transform(
        F.filter(
            pii_spans,
            lambda s: (s["start"] < offset + EXAMPLE_CHARS) & (s["end"] > offset),
        ),
        lambda s: F.struct(
            s["kind"], F.greatest(s["start"] - offset, F.lit(0)), s["end"] - offset
        ),
    )
    label = (F.size(passage_spans) > 0).cast("string")
    sample = training.balanced_sample(
        passages_df,
        label,
        F.xxhash64("passage"),
        [F.col("passage"), passage_spans],
        limit,
    )
    return [Example(text, [Span(*span) for span in spans]) for _, text, spans in sample]


class _ExampleGenerator:
    """Generates passages that mix vocabulary words with synthetic values."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words, self._random = words, Random(seed)

    def _name(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(2, 9))
        )

    def _word(self) -> str:
        word = (
            self._random.choice(self._words)
            if self._words and self._random.random() < 0.8
            else self._name()
        )
        return self._random.choices((word, word.capitalize(), word.upper()), (8, 1, 1))[
            0
        ]

    def _fill(self, placeholder: re.Match) -> str:
        match placeholder[1]:
            case None:
                return self._random.choice(string.digits)
            case "w":
                return self._word()
            case "n":
                return self._name()
            case "c":
                return "".join(
                    self._random.choices("achimmssstu", k=self._random.randint(2, 5))
                )
            case "b":
                return str(self._random.randrange(256))
            case key if key in _PLACEHOLDER_CHOICES:
                return self._random.choice(_PLACEHOLDER_CHOICES[key])
            case alphabet:
                return "".join(
                    self._random.choices(_ALPHABETS[alphabet], k=int(placeholder[2]))
                )

    def example(self) -> Example:
        """Generate a passage of words, decoys and usually one or two labelled values, which are never truncated."""
        text, spans = "", []
        # Make some passages almost entirely words, like most real text.
        sparsity = self._random.choice((1, 1, 1, 5))
        while len(text) < EXAMPLE_CHARS:
            choice = sparsity * self._random.random()
            if choice < 0.25:
                kind = self._random.choice(
                    (*KINDS, "secret", LOOK_ALIKE, LOOK_ALIKE, LOOK_ALIKE)
                )
                parts = re.split("[«»]", self._random.choice(_TEMPLATES[kind]))
                prefix, value, suffix = (
                    _PLACEHOLDER.sub(self._fill, part) for part in parts
                )
                start = len(text) + len(prefix)
                if start + len(value) >= EXAMPLE_CHARS:
                    continue
                spans.append(Span(kind, start, start + len(value)))
                text += (
                    prefix
                    + value
                    + suffix
                    + self._random.choice(("", "", "", ",", "."))
                )
            else:
                text += _PLACEHOLDER.sub(
                    self._fill, self._random.choice(_DECOYS) if choice < 0.45 else "{w}"
                )
            text += self._random.choices(
                (" ", "\n", " " * 24, " " * EXAMPLE_CHARS), (150, 10, 1, 1)
            )[0]
        return Example(text[:EXAMPLE_CHARS], spans)


def generate_synthetic_examples(
    words: Sequence[str], count: int = MAX_EXAMPLES, seed: int = 0
) -> list[Example]:
    """Generate `count` passages that mix the given `words` with synthetic PII and look-alikes."""
    generator = _ExampleGenerator(words, seed)
    return [generator.example() for _ in range(count)]


def generate_examples_from_corpus(
    docs: DataFrame,
    count: int = MAX_EXAMPLES,
    max_background_docs: int = MAX_BACKGROUND_DOCS,
    background_chars: int | None = BACKGROUND_CHARS,
    seed: int = 0,
    text_col: str = "text",
) -> list[Example]:
    """Run `generate_synthetic_examples` with words from up to `max_background_docs` rows of an unannotated corpus.

    Each row contributes `background_chars` characters, or its full text if that is None. Words containing a digit or
    an @ are excluded: they could be PII, and would be learned as negative examples.
    """
    text = sanitize_text(text_col)
    sample_hash = F.xxhash64(F.lit(seed), text)
    excerpt = training.sample_substring(text, sample_hash, background_chars)
    sample = training.balanced_sample(
        docs, F.lit(""), sample_hash, [excerpt], max_background_docs
    )
    words = [
        word
        for _, passage in sample
        for word in passage.split()
        if not re.search("[0-9@]", word)
    ]
    return generate_synthetic_examples(words, count, seed)
