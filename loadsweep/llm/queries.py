"""Queries that run each operator on its full input table with default parameters. Each takes `(spark, data_dir)`.

Where an operator's output is large, such as token ids, the query returns a digest instead.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsweep.llm import (
    bpe,
    html_text,
    language_id,
    language_model,
    lexical_search,
    mixing,
    neighbours,
    quality,
    simhash,
    url_filter,
)
from loadsweep.llm.inverted_index import TERM_PATTERN, InvertedIndex
from loadsweep.llm.pii.detection import find_personal_data
from loadsweep.llm.pii.examples import generate_examples_from_corpus
from loadsweep.llm.pii.patterns import PATTERN_KINDS
from loadsweep.llm.pii.tagger import Tagger
from loadsweep.llm.words import word_count
from loadsweep.session import materialize, apply_tuning_defaults

NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
NUM_SEARCH_RESULTS = 20
TRAINING_MIX = mixing.MixConfig(
    mixing.cyclic_weights([5, 2, 1]), budget=1.0, max_epochs=3.0
)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# DuckDB reference query for `url_verdicts`: checks every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
places AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM places p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

# DuckDB reference query for `benchmark_matches`: joins every term of every item to every document containing it.
_TERMS_SQL = f"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{TERM_PATTERN}')) AS term"""
BENCHMARK_MATCHES_SQL = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY ALL),
totals AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM counts),
weighted AS (
    SELECT doc_id, term, tf,
        floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
        75 + 25 * sum(tf) OVER (PARTITION BY doc_id) * docs // terms AS m
    FROM counts, totals),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark) JOIN weighted USING (term)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= {NUM_SEARCH_RESULTS}
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the session tuning defaults and read `<table_name>.parquet` from `data_dir`."""
    apply_tuning_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(
        neighbours.build_index(embeddings), query_vectors, NUM_NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages, url_filter.create_rules_table(spark, URL_RULES)
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    # Rows with a null id are sampled by content, so keep a hash of the text before dropping it.
    content_hash = F.when(F.isnull("doc_id"), F.xxhash64("text")).alias("content")
    doc_sizes = materialize(
        documents.select(
            "doc_id", "source", word_count("text").alias("size"), content_hash
        )
    )
    return mixing.with_copy_counts(doc_sizes, F.col("size"), TRAINING_MIX).selectExpr(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        "size * mix.copies AS taken",
        "source",
        "mix.copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the filter calibrated for its language."""
    verdicts = quality.assess_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "severity", "cutoff"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        load_default_tokenizer(),
        decoded_col="decoded",
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    documents = read_table(spark, data_dir, "documents")
    detections = find_personal_data(
        documents, Tagger.fit(generate_examples_from_corpus(documents))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 90% of the corpus."""
    scored = language_model.score_documents(
        read_table(spark, data_dir, "documents"), _fold_index(10) != 0
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.selectExpr(
        "doc_id",
        "NOT in_training AS held_out",
        *count_cols,
        "unigram_score AS base_score",
        "score",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents when training the network."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_index(3) == 1
    )
    network = language_id.train_language_network(documents.filter("NOT held_out"))
    predictions = language_id.identify_languages(documents, network)
    return predictions.selectExpr(
        "doc_id", "held_out", "language.lang AS lang_pred", "language.score"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 lexical matches for each benchmark item, as candidates for contamination checks."""
    index = InvertedIndex.build(read_table(spark, data_dir, "documents"))
    return lexical_search.search(
        index, read_table(spark, data_dir, "benchmark"), NUM_SEARCH_RESULTS
    )
