"""Byte-level BPE encoding and decoding with an existing ranked vocabulary.

The distinct pre-tokens in a batch of texts are stored in a single linked list of symbols. A bucket queue holds the
candidate merge positions for each rank. A hierarchical bitmap finds the lowest queued rank, and all of its
positions that are still valid are merged in one step. Symbols are never rescanned, so a million-byte pre-token
costs no more than a million bytes of short ones.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from loadsweep.llm.joins import unique_column_name
from loadsweep.llm.tasks import map_texts
from loadsweep.shipping import distribute_library

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK = 2_000_000

_BATCH_BYTES = 8 * 1024 * 1024
_LISTED_CHARS = 1 << 20


class RankQueue:
    """A bucket queue of positions by merge rank. Bit i of a level is set if word i of the level below is nonzero."""

    def __init__(self, num_ranks: int) -> None:
        self._ranks = num_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks past the queue's range mean no merge and are skipped."""
        order = np.flatnonzero(ranks < self._ranks)
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._buckets[rank], slot = [], rank
                for words in self._levels:
                    slot, bit = divmod(slot, 64)
                    words[slot] |= 1 << bit
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, using one find-first-set per level."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        slot = rank
        for words in self._levels:
            slot, bit = divmod(slot, 64)
            words[slot] ^= 1 << bit
            if words[slot]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class Tokenizer:
    """A byte-level BPE tokenizer defined by a vocabulary and a pre-tokenization pattern. A token's rank is its id.

    Pre-tokens found in the vocabulary are encoded directly. Otherwise, the adjacent pair forming the lowest-ranked
    token is merged, leftmost first, until no mergeable pair remains. There are no special tokens.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if max(ranks.values()) > MAX_RANK:
            raise ValueError(
                f"a vocabulary with ranks above {MAX_RANK} is too large to broadcast"
            )
        self._pattern = regex.compile(pattern)
        # Sentinel id just past the vocabulary, meaning no token. It separates pre-tokens and never merges.
        self._none = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._none + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        keys, merge_ranks = np.array([*pairs, (np.iinfo(np.int64).max, self._none)]).T
        self._pair_keys = keys.copy()
        self._pair_ranks = merge_ranks.astype(np.int32)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a vocabulary from a local file with a base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode one or more texts as lists of token ids."""
        index: defaultdict[str, int] = defaultdict(count().__next__)
        codes = [
            np.fromiter(map(index.__getitem__, self._split(text)), np.int32)
            for text in texts.to_pylist()
        ]
        ids = self._encode_pre_tokens([pre_token.encode() for pre_token in index]).take(
            np.concatenate(codes)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(list(map(len, codes)))), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes. A list that is null or contains an invalid id decodes to null."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > self._none), self._none, flat_ids)
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _split(self, text: str) -> list[str] | Iterator[str]:
        """Split a text into pre-tokens, lazily if `findall` would build a large list or return capture groups."""
        if len(text) > _LISTED_CHARS or self._pattern.groups:
            return (match[0] for match in self._pattern.finditer(text))
        return self._pattern.findall(text)

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> pa.ListArray:
        vocab_ids = (
            pc.index_in(pa.array(pre_tokens, pa.binary()), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        sizes = np.fromiter(map(len, pre_tokens), np.int64)
        lengths = np.where(vocab_ids < 0, sizes, 1)
        boundaries = lengths_to_offsets(lengths + 1)
        starts = boundaries[:-1] + 1
        content = np.frombuffer(b"".join(pre_tokens), np.uint8)[
            concat_ranges(lengths_to_offsets(sizes)[:-1], lengths)
        ]
        symbols = np.full(boundaries[-1] + 1, self._none, np.int32)
        symbols[concat_ranges(starts, lengths)] = self._byte_ids[content]
        symbols[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        self._merge(symbols)
        token_positions = np.flatnonzero(symbols != self._none)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, boundaries), symbols[token_positions]
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], self._none
        )

    def _merge(self, symbols: np.ndarray) -> None:
        """Apply BPE merges in place, replacing the right symbol of each merged pair with the sentinel."""
        boundaries = np.flatnonzero(symbols == self._none)
        positions = np.arange(len(symbols), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_ranks = self._rank_of(symbols, np.roll(symbols, -1))
        queue = RankQueue(self._none)
        queue.push(pair_ranks, positions)
        while queue:
            rank, candidates = queue.pop()
            pos = candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(pos):
                continue
            if (overlaps := next_pos[pos[:-1]] == pos[1:]).any():
                pos = pos[_offset_in_run(np.append(True, ~overlaps)) % 2 == 0]

            # Rank the new pairs each merge would create if merges were applied sequentially from left to right.
            ends = next_pos[next_pos[pos]]
            left_symbols = symbols[prev_pos[pos]]
            left_symbols[1:][ends[:-1] == pos[1:]] = rank
            left_ranks = self._rank_of(left_symbols, rank)
            right_ranks = self._rank_of(rank, symbols[ends])
            if (creates_lower_rank := np.minimum(left_ranks, right_ranks) < rank).any():
                mask = _mask_through_first_marked(
                    creates_lower_rank, run_start_mask(boundaries.searchsorted(pos))
                )
                pos = pos[mask]
                ends = ends[mask]
                left_ranks = left_ranks[mask]
                right_ranks = right_ranks[mask]
                queue.push(np.full(len(candidates), rank), candidates)

            removed_pos = next_pos[pos]
            symbols[removed_pos] = pair_ranks[removed_pos] = self._none
            symbols[pos], next_pos[pos], prev_pos[ends] = rank, ends, pos
            left_pos = prev_pos[pos]
            pair_ranks[pos] = right_ranks
            pair_ranks[left_pos] = left_ranks
            queue.push(
                np.concatenate([right_ranks, left_ranks]),
                np.concatenate([pos, left_pos]),
            )


def _offset_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's offset from the start of its run."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))


def _mask_through_first_marked(
    is_marked: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Return a mask selecting each run's elements up to and including the first marked one."""
    prefix_counts = np.cumsum(is_marked) - is_marked
    return (
        prefix_counts
        == prefix_counts[np.arange(len(is_run_start)) - _offset_in_run(is_run_start)]
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add a column of token ids and, if `decoded_col` is set, decode them back to bytes in the same pass.

    Texts are not truncated, and null or empty texts produce no ids. Duplicate rows are preserved, empty input gives
    empty output, and existing output columns are overwritten. There is no shuffle; only the vocabulary is broadcast.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    if decoded_col is None:
        ids = map_texts(
            spark,
            lambda texts: tokenizer_bc.value.encode(texts),
            text_col,
            "array<int>",
            _BATCH_BYTES,
        )
        return docs.withColumn(output_col, ids)

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = tokenizer_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [encoded, tokenizer_bc.value.decode(encoded)], ["ids", "decoded"]
        )

    tmp_col = unique_column_name(docs, "_round_trip")
    df = docs.withColumn(
        tmp_col,
        map_texts(
            spark, round_trip, text_col, "ids array<int>, decoded binary", _BATCH_BYTES
        ),
    )
    return df.withColumns(
        {output_col: F.col(tmp_col)["ids"], decoded_col: F.col(tmp_col)["decoded"]}
    ).drop(tmp_col)


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of bytes decoded from each list of token ids. The bytes may not be valid UTF-8.

    A list that is null, or contains a null or out-of-vocabulary id, decodes to null. Empty lists decode to empty
    bytes, and long lists are not truncated. Duplicate rows are preserved, empty input gives empty output, and an
    existing `output_col` is overwritten.
    """
    distribute_library(df.sparkSession)
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def to_bytes(ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(ids)

    return df.withColumn(output_col, F.arrow_udf(to_bytes, "binary")(ids_col))
