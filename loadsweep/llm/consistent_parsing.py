"""Locally consistent parsing of a batch of texts (Mehlhorn, Sundar and Uhrig, 1997).

Each text is split into short phrases, each phrase is hashed, and the sequence of hashes is parsed again until one
hash remains. A phrase boundary depends only on the five preceding runs of symbols and the following one.
A passage is therefore split and hashed identically at every level wherever it occurs, apart from a few phrases at
each end. This also allows texts of any length to be parsed in chunks, carrying over a few runs per level.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import count
from typing import NamedTuple

import numpy as np

from loadsweep.llm.arrays import lengths_to_offsets, run_start_mask

# Four rounds of deterministic coin tossing reduce 64-bit symbols to six colours. Local maxima are then at most ten
# runs apart, and each end of a text can add one more run to a phrase.
COIN_TOSSING_ROUNDS = 4
MAX_PHRASE_RUNS = 12
CHUNK_CHARS = 512 * 1024

_HASH_BASE = 0x9E3779B97F4A7C15
_CODE_POINT_BITS = 21
_PHRASE_BATCH_SIZE = 1 << 14


class Phrases(NamedTuple):
    """A batch of phrases at one `level` (1-based), with each phrase's hash (`names`), text index (`texts`) and span."""

    level: int
    names: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def reduce_alphabet(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Map symbols to a much smaller set of colours. Adjacent symbols must be distinct, and remain so.

    A colour encodes the index and value of the lowest bit in which a symbol differs from its predecessor (Cole and
    Vishkin, 1986). The first symbol of a text uses bit 0.
    """
    diff_bits = symbols ^ np.roll(symbols, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((symbols & lowest_bit) != 0)


def _phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase start indices: text starts, plus local colour maxima that do not create a single-symbol phrase."""
    colours = symbols
    for _ in range(COIN_TOSSING_ROUNDS):
        colours = reduce_alphabet(colours, text_starts)
    is_start = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    is_start[text_starts - 1] = is_start[(text_starts + 1) % len(is_start)] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_PHRASE_BATCH_SIZE * MAX_PHRASE_RUNS, base, np.uint64))


def _hash_phrases(
    symbols: np.ndarray, run_lengths: np.ndarray, phrase_bounds: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each phrase's symbols and run lengths, mixed with the SplitMix64 finaliser."""
    hashes = np.empty(len(phrase_bounds) - 1, np.uint64)
    for batch_start in range(0, len(hashes), _PHRASE_BATCH_SIZE):
        bounds = phrase_bounds[batch_start : batch_start + _PHRASE_BATCH_SIZE + 1]
        start, stop = bounds[0], bounds[-1]
        terms = (run_lengths[start:stop].view(np.uint64) << _CODE_POINT_BITS) + symbols[
            start:stop
        ]
        prefix_sums = np.cumsum(terms * _powers(_HASH_BASE)[: stop - start])[
            bounds[1:] - start - 1
        ]
        inv_powers = _powers(pow(_HASH_BASE, -1, 1 << 64))[bounds[:-1] - start]
        hashes[batch_start : batch_start + _PHRASE_BATCH_SIZE] = (
            np.diff(prefix_sums, prepend=np.uint64(0)) * inv_powers
        )
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


class _LevelParser:
    """An incremental parser for one level, fed one chunk at a time. A run of equal symbols counts as one symbol.

    Symbol boundaries (`offsets`) and text boundaries (`text_offsets`) are in code points from the start of the batch.
    A chunk's last phrase may continue in the next, so its runs are buffered along with those that determine its start.
    """

    def __init__(self, text_offsets: np.ndarray) -> None:
        self._borders = text_offsets
        self._held: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        self._named_runs = 0

    def shorten(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parse a chunk and return the completed phrases' hashes and offsets, plus a mask of multi-symbol phrases."""
        runs, run_lengths, offsets = self._runs(symbols, offsets)
        bounds = _phrase_starts(runs, self._text_starts(offsets))
        bounds = bounds[np.searchsorted(bounds, self._named_runs) :]
        if offsets[-1] == self._borders[-1]:
            bounds = np.append(bounds, len(runs))
        buffer_start = max(bounds[-1] - COIN_TOSSING_ROUNDS - 1, 0)
        self._held = tuple(
            column[buffer_start : len(runs)].copy()
            for column in (runs, run_lengths, offsets)
        )
        self._named_runs = bounds[-1] - buffer_start
        return (
            _hash_phrases(runs, run_lengths, bounds),
            offsets[bounds],
            np.diff(bounds) + run_lengths[bounds[:-1]] > 2,
        )

    def _text_starts(self, offsets: np.ndarray) -> np.ndarray:
        interior_offsets = self._borders[
            (self._borders > offsets[0]) & (self._borders < offsets[-1])
        ]
        return np.append(0, np.searchsorted(offsets, interior_offsets))

    def _runs(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run-length encode a chunk with the buffered runs prepended. Return the runs' symbols, lengths and offsets."""
        extra_counts = np.zeros(0, np.int64)
        if self._held:
            runs, run_lengths, starts = self._held
            symbols = np.append(runs, symbols)
            offsets = np.append(starts, offsets)
            extra_counts = run_lengths - 1
        is_run_start = run_start_mask(symbols)
        is_run_start[self._text_starts(offsets)] = True
        run_bounds = np.flatnonzero(np.append(is_run_start, True))
        run_lengths = np.diff(run_bounds)
        run_lengths[: len(extra_counts)] += extra_counts
        return symbols[run_bounds[:-1]], run_lengths, offsets[run_bounds]


def parse(texts: Sequence[str], chunk_chars: int = CHUNK_CHARS) -> Iterator[Phrases]:
    """Yield all phrases, ordered within each level. Each level at least halves the phrase count, down to a single root.

    Empty texts have no phrases. A text's phrases are independent of the other texts in the batch and of `chunk_chars`,
    which bounds the memory used in addition to the texts themselves.
    """
    batch = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    parsers = defaultdict(partial(_LevelParser, text_offsets))
    for start in range(0, len(batch), chunk_chars):
        symbols = np.frombuffer(
            batch[start : start + chunk_chars].encode("utf-32-le"), np.uint32
        )
        offsets = np.arange(start, start + len(symbols) + 1)
        for level in count(1):
            symbols, offsets, is_new = parsers[level].shorten(symbols, offsets)
            # Skip finished roots, which remain as single-symbol phrases while longer texts are still being parsed.
            selection = slice(None) if level == 1 or is_new.all() else is_new
            starts = offsets[:-1][selection]
            ends = offsets[1:][selection]
            text_indices = np.repeat(
                np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
            )
            base_offsets = text_offsets[text_indices]
            yield Phrases(
                level,
                symbols[selection],
                text_indices,
                starts - base_offsets,
                ends - base_offsets,
            )
            if not len(symbols) or (not len(starts) and level == len(parsers)):
                break
