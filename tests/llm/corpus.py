"""Small test corpora. All texts, addresses and numbers in this directory are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ÄRGER İ Ärger\u00a0non-breaking\u2028\x1c\x85 \x00 😀",
    " two  Words\r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_match",
    "_MIX",
    "_first",
    "_round_trip",
    "id",
    "size",
    "weight",
    "key",
    "count",
    "label",
    "odd.name",
)


def prose(
    seed: int, words: int = 60, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words with no repeated passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether the columns added by `with_conflicting_columns` are unchanged in the first row."""
    return set(df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()) == {
        "mine"
    }


def make_documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build documents from texts (given sequential IDs) or tuples of the leading columns, plus conflicting columns."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
