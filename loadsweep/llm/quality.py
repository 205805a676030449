"""Quality rules whose cutoffs carry a statistical guarantee, in built-in expressions only.

Two base rules always apply: a document needs ten words, of which at most a fifth may lie in repeated passages.
Every further rule is a signal with a nominal limit, and a document's *severity* is the highest multiple of a limit
that it reaches. Labelled documents then decide, per stratum, the severity above which documents are rejected. The
rules are not fitted to the labels, so all labels serve as a holdout (Angelopoulos et al., "Learn then Test", 2021).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsweep.llm.joins import join_as_struct, join_summary_as_struct
from loadsweep.llm.words import WORD_PATTERN, split_words
from loadsweep.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PASSAGE_WORDS = 5

# Labelled ids are marked in a bitmap of 2^16 words of 64 bits, which bounds its broadcast at about 5 MB.
_BITMAP_WORD_BITS = 16

# Signals that grow as a text gets worse, as SQL over the columns of `text_counts`, each with its nominal limit.
DEFAULT_RULES = {
    "try_divide(n_symbols, n_words)": 0.1,
    "try_divide(n_dup_lines, n_lines)": 0.4,
    "try_divide(n_stutters, n_words)": 0.15,
    "try_divide(n_capitals, word_chars)": 0.2,
    "try_divide(word_chars - n_letters, word_chars)": 0.3,
    "try_divide(word_chars, n_words)": 12.0,
}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules, and the promise that their cutoffs keep.

    With probability `confidence`, in all strata at once, the rules reject at most the share `max_false_rejection`
    of the good documents that pass the base rules. `cutoffs` are the severities that may be chosen.
    """

    rules: Mapping[str, float] = field(default_factory=DEFAULT_RULES.copy)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    cutoffs: tuple[float, ...] = tuple(2 ** (step / 4) for step in range(21))

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )

    def severity(self) -> Column:
        """The highest multiple of its limit that a signal reaches."""
        return F.greatest(
            F.lit(0.0),
            *(F.expr(signal) / limit for signal, limit in self.rules.items()),
        )

    def labels_needed(self, tests: int) -> int:
        """The fewest good documents that can certify a cutoff, if it rejects none of them."""
        return math.ceil(
            math.log((1 - self.confidence) / tests)
            / math.log(1 - self.max_false_rejection)
        )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key occurs more than once. Sorting the items must bring equal keys together."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return _let(F.sort_array(items), with_equal_neighbour)


def _count_words_in_repeated_passages(words: Column) -> Column:
    """How many words lie in a run of `PASSAGE_WORDS` that the text holds twice or more.

    Sorting numbers is much cheaper than sorting text. So each run first becomes its hash and position in one
    integer, and only runs with a repeated hash are compared word for word.
    """

    def passage(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(PASSAGE_WORDS)]

    def covered(starts: Column) -> Column:
        up_to_next = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(PASSAGE_WORDS)
            ),
        )
        return F.aggregate(up_to_next, F.lit(0), lambda total, count: total + count)

    every_start = F.sequence(F.lit(0), F.size(words) - PASSAGE_WORDS)
    hashed = F.transform(
        every_start, lambda start: F.shiftleft(F.xxhash64(*passage(start)), 32) + start
    )
    suspects = F.transform(
        _filter_duplicated_items(hashed, lambda packed: F.shiftright(packed, 32)),
        lambda packed: packed.bitwiseAND(0x7FFFFFFF).cast("int"),
    )
    spelled = F.transform(
        suspects,
        lambda start: F.struct(
            F.concat_ws(" ", *passage(start)).alias("text"), start.alias("start")
        ),
    )
    repeated_starts = F.sort_array(
        _filter_duplicated_items(spelled, lambda run: run["text"])["start"]
    )
    return F.when(
        F.size(words) > PASSAGE_WORDS, _let(repeated_starts, covered)
    ).otherwise(0)


def compute_text_stats(text: Column | str) -> Column:
    """A struct of the counts that rules are written in. Null counts as the empty text.

    `n_lines` are the lines with a word, `n_dup_lines` those of them that equal an earlier one, `word_chars` the
    code points in words, `n_symbols` the characters `#*$%&|<>`, and `n_stutters` the words that equal the one before.
    A text of n words takes O(n log n) and no shuffle.
    """
    text = F.coalesce(text, F.lit(""))

    def characters(kind: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kind}]+", ""))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": characters("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_passages(words),
            "n_lines": F.size(lines),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_letters": characters(r"\p{L}\p{M}"),
            "n_capitals": characters(r"\p{Lu}"),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        split_words(text),
        lambda words: _let(worded_lines, lambda lines: counts(words, lines)),
    )


def compute_quality_metrics(
    docs: DataFrame,
    policy: QualityPolicy,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: `doc_id`, `stratum`, the whole `row` as a struct, its `text_counts`, `base_failed`, `severity`."""
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(stratum_col).alias("stratum"),
        F.struct("*").alias("row"),
        F.inline(F.array(compute_text_stats(text_col))),
    )
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    base_failed = (F.col("n_words") < MIN_WORDS) | repetitive
    return counted.withColumns(
        {"base_failed": base_failed, "severity": policy.severity()}
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """The exact chance of at most so many successes, summed in logarithms so that no term underflows."""

    def state(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_term(so_far: Column, i: Column) -> Column:
        term = (
            so_far["term"]
            + F.log((trials - i + 1) / i)
            + math.log(probability / (1 - probability))
        )
        return state(
            term,
            F.greatest(term, so_far["total"])
            + F.log1p(F.exp(-F.abs(term - so_far["total"]))),
        )

    none = trials * math.log1p(-probability)
    some = F.aggregate(F.sequence(F.lit(1), successes), state(none, none), add_term)[
        "total"
    ]
    return F.exp(F.when(successes == 0, none).otherwise(some))


def calibrate_cutoffs(
    measured: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Choose each stratum's `cutoff` from `labels`, whose `quality` is 1 for a good `doc_id` and 0 for a bad one.

    A cutoff is *certified* if an exact binomial test refutes that it rejects too many good documents. The error
    level is divided among the strata (Bonferroni). Within a stratum the cutoffs are nested, so they form a fixed
    sequence of tests and need no further correction. Of the certified cutoffs, the one that misjudges the fewest
    labelled documents is taken, and of several such the middle one.

    Every stratum is certified on its own labels alone, and one without a certified cutoff gets no row. A stratum with
    too few good documents to pass any test takes no share of the error level. Null labels are ignored, and a document
    labelled both ways counts as good.
    """
    verdicts = (
        labels.groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
        .filter("good IS NOT NULL")
    )
    trials = (
        measured.filter("NOT base_failed")
        .groupBy("doc_id", "stratum")
        .agg(F.max("severity").alias("severity"))
    )
    good = F.col("good")
    rejected = F.col("severity") > F.col("cutoff")
    tallies = materialize(
        trials.join(verdicts, "doc_id")
        .withColumn(
            "cutoff", F.explode(F.lit([float(cutoff) for cutoff in policy.cutoffs]))
        )
        .groupBy("stratum", "cutoff")
        .agg(
            F.count_if(good).alias("good_docs"),
            F.count_if(good & rejected).alias("good_rejected"),
            F.count_if(~good & ~rejected).alias("bad_kept"),
        )
    )
    tallies = tallies.filter(F.col("good_docs") >= policy.labels_needed(1))
    tests = max(1, tallies.select("stratum").distinct().count())
    mistakes = F.col("good_rejected") + F.col("bad_kept")
    return (
        # At or above the mean the chance is over a half, so the sum is not worth taking.
        tallies.filter(
            F.col("good_rejected") < policy.max_false_rejection * F.col("good_docs")
        )
        .withColumn(
            "p_value",
            binomial_cdf(
                F.col("good_rejected"), F.col("good_docs"), policy.max_false_rejection
            ),
        )
        .filter(F.col("p_value") <= (1 - policy.confidence) / tests)
        .withColumn(
            "place", F.rank().over(Window.partitionBy("stratum").orderBy(mistakes))
        )
        .filter("place = 1")
        .groupBy("stratum")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(cutoff, good_docs, good_rejected, bad_kept, p_value))) AS tied"
            )
        )
        .selectExpr("stratum", "tied[size(tied) div 2] AS chosen")
        .select("stratum", "chosen.*")
    )


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add each document's `cutoff` and whether it is `kept`.

    Null is a stratum like any other. A stratum with no certified cutoff is held to the base rules alone, and a
    severity equal to the cutoff passes.
    """
    judged, match = join_summary_as_struct(
        measured, cutoffs.select("stratum", "cutoff"), {"stratum": F.col("stratum")}
    )
    judged = judged.withColumn("cutoff", F.col(match)["cutoff"]).drop(match)
    return judged.withColumn(
        "kept", F.expr("NOT base_failed AND (cutoff IS NULL OR severity <= cutoff)")
    )


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    policy: QualityPolicy | None = None,
    **columns: str,
) -> DataFrame:
    """`measure`, `calibrate` and `judge` all documents. `columns` are the names that `measure` takes.

    Null and empty texts have no words and fail the base rules, and very long ones are counted whole. Repeated rows each
    get a verdict but count as one trial. No documents give no rows, and other columns are ignored.
    """
    policy = policy or QualityPolicy()
    measured = materialize(compute_quality_metrics(docs, policy, **columns).drop("row"))
    return judge(measured, calibrate_cutoffs(measured, labels, policy))


def _prefilter_labelled_docs(
    docs: DataFrame, doc_id: Column, labels: DataFrame
) -> DataFrame:
    """All labelled documents, and the others whose id shares a bit with one. Beyond millions of labels, most do."""

    def word_and_bit(value: Column) -> tuple[Column, Column]:
        code = F.xxhash64(value.try_cast(labels.schema["doc_id"].dataType))
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), code.bitwiseAND(63).cast("int")
        )
        return F.shiftright(code, 64 - _BITMAP_WORD_BITS), bit

    word, bit = word_and_bit(F.col("doc_id"))
    bitmap = labels.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    word, bit = word_and_bit(doc_id)
    marked, match = join_as_struct(docs, F.broadcast(bitmap), {"word": word}, "inner")
    return marked.filter(F.col(match)["bits"].bitwiseAND(bit) != 0).drop(match)


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    policy: QualityPolicy | None = None,
    **columns: str,
) -> DataFrame:
    """The rows of `docs` that `assess` would keep, with all their columns.

    The labelled documents are measured first, and all are then filtered in one pass. No text is shuffled, however
    many labels there are.
    """
    policy = policy or QualityPolicy()
    labelled = _prefilter_labelled_docs(
        docs, F.col(columns.get("id_col", "doc_id")), labels
    )
    cutoffs = calibrate_cutoffs(
        compute_quality_metrics(labelled, policy, **columns), labels, policy
    )
    return (
        judge(compute_quality_metrics(docs, policy, **columns), cutoffs)
        .filter("kept")
        .select("row.*")
    )
