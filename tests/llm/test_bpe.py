"""Test the rank queue against a plain sort and the BPE tokenizer against tiktoken."""

import base64
import os
import random
import unicodedata
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from loadsweep.llm import bpe, queries
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    prose,
    table,
)
from tests.support import collect_tuples


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


def assert_same_encoding(tokenizer, reference, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("size", [1, 64, 65, 4096, 300_000])
def test_queue_pops_buckets_in_rank_order(size):
    ranks = np.append(np.random.default_rng(0).integers(size + 1, size=2000), size - 1)
    queue, popped = bpe.RankQueue(size), []
    queue.push(ranks[:900], np.arange(900))
    queue.push(ranks[900:], np.arange(900, len(ranks)))
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in sorted(positions)]
    assert popped == sorted(
        (rank, position) for position, rank in enumerate(ranks) if rank < size
    )


def test_edge_case_encoding_matches_tiktoken(tokenizer, library):
    rng = random.Random(0)
    fragments = [
        "a",
        "the",
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "'LL",
        "1",
        "00",
        "é",
        "😀",
        "—",
        "...",
        "\x1c",
        "\u00a0",
        "字",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(500)]
    char_runs = [char * length for char in "a .0" for length in range(1, 40)]
    assert_same_encoding(
        tokenizer, library, [*EDGE_CASE_TEXTS[1:], "<|endoftext|>", *texts, *char_runs]
    )
    assert_same_encoding(tokenizer, library, [""])


def test_splitting_of_assigned_code_points_matches_tiktoken(tokenizer, library):
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    assert_same_encoding(
        tokenizer,
        library,
        ["".join(f"a{c}  {c}1" for c in assigned_chars[::3] + assigned_chars[:0x3100])],
    )


@pytest.mark.parametrize("seed", range(8))
def test_merges_with_random_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = [
        "".join(letters).encode()
        for length in range(2, 6)
        for letters in product("ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 35)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab ", (10, 6, 1), k=rng.randint(1, 80)))
        for _ in range(300)
    ]
    assert_same_encoding(bpe.Tokenizer(ranks), make_tiktoken_encoding(ranks), texts)


def test_very_long_pre_tokens(tokenizer, library):
    assert_same_encoding(
        tokenizer, library, [prose(1, 4000).replace(" ", ""), "a" * 20_001]
    )
    long_text = prose(2, 300_000).replace(" ", "")
    assert tokenizer.decode(tokenizer.encode(pa.array([long_text]))).to_pylist() == [
        long_text.encode()
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Tokenizer({b"a": 0})


def test_dataframe_encode_decode_round_trip(spark, tokenizer):
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, (0, None)])
    decoded_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    assert [
        (text or "").encode() == decoded
        for text, decoded in collect_tuples(decoded_df, "text", "decoded")
    ] == [True] * 7
    assert preserves_conflicting_columns(
        bpe.encode(docs_df, tokenizer, decoded_col="decoded")
    )
    assert bpe.encode(docs_df.limit(0), tokenizer).isEmpty()
    token_ids_df = make_df(
        spark,
        "n int, token_ids array<int>",
        list(enumerate([[64, 65], [], None, [None], [-1], [50256]])),
    )
    assert [
        decoded
        for _, decoded in collect_tuples(
            bpe.decode(token_ids_df, tokenizer), "n", "decoded"
        )
    ] == [b"ab", b"", *[None] * 4]


def test_token_digests_query_matches_tiktoken(spark, data_dir, library):
    def compute_digests(text):
        token_ids = library.encode_ordinary(text)
        return (
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = sorted(
        (row["doc_id"], *compute_digests(row["text"] or ""))
        for row in table(data_dir, "documents")
    )
    assert (
        collect_tuples(queries.compute_token_digests(spark, data_dir), "*") == expected
    )
