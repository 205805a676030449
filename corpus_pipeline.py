"""Convert raw documents to token IDs for training: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage takes `(spark, docs, sf_dir)` and returns a DataFrame. All stages except the last preserve the input
columns, regardless of their names. Empty input produces empty output.

    spark-submit corpus_pipeline.py --data /data/corpus --output /data/corpus-v1
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsweep.llm import bpe, mixing, quality, simhash
from loadsweep.llm.pii.detection import mask_personal_data
from loadsweep.llm.pii.examples import generate_examples_from_corpus
from loadsweep.llm.pii.tagger import Tagger
from loadsweep.llm.queries import TRAINING_MIX, read_table, load_default_tokenizer
from loadsweep.llm.words import word_count
from loadsweep.session import build_session, new_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds validated against the labels in `sf_dir`.

    Null and empty texts are dropped, and long texts are evaluated without truncation. Duplicate rows get the same
    result. A null language is treated as its own stratum, and strata with too few labels use only the base rules.
    """
    return quality.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates.

    Duplicate rows are reduced to one, and null IDs sort last. Null texts and texts without words form one group.
    Dissimilar texts that share an ID are all kept. Long texts are fingerprinted without truncation.
    """
    return simhash.drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if the column exists.

    Null and empty texts are unchanged, long texts are scanned in full, and duplicate rows are each masked.
    """
    masked = mask_personal_data(docs, Tagger.fit(generate_examples_from_corpus(docs)))
    return (
        masked.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of the word count.

    Copies keep their ID, and rows with the same ID get the same number of copies. A null source is treated as its own
    source, and a null text counts as zero words. Long texts are never split or truncated.
    """
    return mixing.mix_sources(docs, word_count("text"), TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids` and `n_tokens`.

    Null and empty texts produce no tokens, long texts are encoded without truncation, and duplicate rows are kept.
    """
    encoded = bpe.encode(docs, load_default_tokenizer())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_masking", mask),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final result.

    Each stage writes Parquet to a subdirectory of `output_dir` that must not already exist, and the next stage reads
    it back. `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_work_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
