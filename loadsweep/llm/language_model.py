"""Document scoring with an n-gram language model trained on the corpus itself.

The model retains every n-gram of every training document, so it stays distributed:

1. Documents are tokenised once, into blocks of bounded size.
2. Each block sends its distinct n-grams with their local training counts and receives the global counts. N-gram orders
   are processed sequentially, so that only one shuffle is on disk at a time.
3. Each block builds and traverses the part of the backoff automaton that is reachable from its own text.

Words and n-grams are identified by a 64-bit hash, as is standard for large n-gram models.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loadsweep.llm import key_counts
from loadsweep.llm.arrays import (
    get_list_values,
    to_single_row_list_array,
    lengths_to_offsets,
)
from loadsweep.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NgramModel,
    Ngrams,
    distinct_ngrams,
    sum_per_text,
)
from loadsweep.llm.tasks import sanitize_text, iter_batch_slices
from loadsweep.session import materialize
from loadsweep.shipping import distribute_library

BLOCK_BYTES = 4 * 1024 * 1024
SHARD_NGRAMS = 1_000_000
FAN_OUT = 256

_SCORE_SCHEMA = "in_training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


def _tokenise(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its document ids, dictionary-encoded tokens and the word hash for each token id."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], block_bytes):
            docs = batch[batch_slice]
            split = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
            non_empty = pc.not_equal(split.flatten(), "")
            lengths = np.bincount(
                pc.list_parent_indices(split).filter(non_empty).to_numpy(),
                minlength=len(docs),
            )
            words = split.flatten().filter(non_empty).dictionary_encode()
            tokens = np.insert(
                words.indices.to_numpy() + 1, lengths_to_offsets(lengths), END_TOKEN
            )
            vocabulary = [b"", *words.dictionary.cast(pa.large_binary()).to_pylist()]
            yield pa.record_batch(
                {
                    "ids": to_single_row_list_array(docs["doc_id"]),
                    "in_training": to_single_row_list_array(docs["in_training"]),
                    "size": [len(tokens)],
                    "tokens": [key_counts.pack(tokens)],
                    "word_hashes": [
                        np.fromiter(map(xxh3_64_intdigest, vocabulary), "<u8").tobytes()
                    ],
                }
            )


def _unpack_block(
    blocks: pa.RecordBatch | pa.Table, row: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's tokens, word hashes and per-document token counts."""
    tokens = key_counts.unpack(blocks["tokens"][row].as_py()).astype(np.int32)
    return (
        tokens,
        np.frombuffer(blocks["word_hashes"][row].as_py(), "<u8"),
        np.diff(np.flatnonzero(tokens == END_TOKEN)),
    )


def _build_count_requests(
    n: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks in batches:
        for row, block_id in enumerate(blocks["block"].to_pylist()):
            tokens, word_hashes, lengths = _unpack_block(blocks, row)
            keys, ngram_ids = distinct_ngrams(tokens, word_hashes, n)
            train_ngram_ids = ngram_ids[1:][
                np.repeat(get_list_values(blocks, "in_training", row), lengths)
            ]
            if len(keys):
                counts = np.bincount(
                    train_ngram_ids[train_ngram_ids >= 0], minlength=len(keys)
                )
                yield from key_counts.build_requests(
                    block_id, keys, counts, shards
                ).to_batches()


def _count_ngrams(blocks: DataFrame, n: int, shards: int, fan_out: int) -> DataFrame:
    """Return the global training counts of each block's n-grams of order `n`."""
    initial_shards = min(shards, fan_out)
    requests = blocks.mapInArrow(
        partial(_build_count_requests, n, initial_shards), key_counts.REQUEST_SCHEMA
    )
    responses = key_counts.compute_responses(requests, initial_shards, shards, fan_out)
    return materialize(responses, free_shuffles=True).withColumn("n", F.lit(n))


def score_documents(
    docs: DataFrame,
    in_training: Column,
    model: NgramModel = NgramModel(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shard_ngrams: int = SHARD_NGRAMS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the documents where `in_training` is true, then score all documents.

    Tokens are the ASCII-lowercased words plus one end token. The result has `doc_id`, `in_training`, `n_tokens`,
    `n_known` (tokens seen in training), `unigram_score` and `score` (the full text's log10 probability without
    and with n-gram context), and `train_tokens`.

    A null text is treated as empty and has only the end token. Duplicate rows are counted and scored separately, and
    ids are only passed through. Without training documents every token has probability 1. Empty input returns no rows.
    `block_bytes`, `shard_ngrams` and `fan_out` are tuning parameters and do not affect the result.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(in_training, F.lit(False)).alias("in_training"),
        sanitize_text(text_col).alias("text"),
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    blocks = texts.mapInArrow(
        partial(_tokenise, block_bytes),
        f"ids array<{id_type}>, in_training array<boolean>, size bigint, tokens binary, word_hashes binary",
    )
    # Checkpoint to keep block contents and ids stable, so that responses still match after a task retry.
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    total_tokens = blocks.select(F.sum("size")).first()[0] or 0
    shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_tokens / shard_ngrams)
    )
    count_dfs = [
        _count_ngrams(blocks, n, shards, max(2, fan_out))
        for n in range(1, model.order + 1)
    ]
    train_tokens, vocab_size = (
        count_dfs[0]
        .selectExpr("coalesce(sum(occurrences), 0)", "coalesce(sum(kinds), 0)")
        .first()
    )
    responses = reduce(lambda acc, df: acc.union(df), count_dfs).select(
        "sender", "n", "shard", "counts"
    )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        *tokens_and_hashes, lengths = _unpack_block(block, 0)
        ngrams = Ngrams(*tokens_and_hashes, model.order)
        counts = key_counts.unpack_counts(
            block_responses.sort_by([("n", "ascending"), ("shard", "ascending")])
        )
        automaton = BackoffAutomaton(ngrams, counts, train_tokens, vocab_size, model)
        return pa.table(
            {
                "doc_id": block["ids"][0].values,
                "in_training": block["in_training"][0].values,
                "n_tokens": lengths,
                "n_known": sum_per_text(
                    (counts[ngrams.ending_at[0]] > 0).astype(np.int64), lengths
                ),
                "unigram_score": sum_per_text(
                    automaton.word_weights()[ngrams.tokens], lengths
                ),
                "score": sum_per_text(automaton.traverse(ngrams.tokens), lengths),
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("sender"))
    scored = cogrouped.applyInArrow(score_block, f"doc_id {id_type}, {_SCORE_SCHEMA}")
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))
