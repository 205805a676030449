"""A weighted automaton with failure arcs for an n-gram model, restricted to the n-grams in one block of text.

Each state is a context seen in training, with an arc for each word seen after it. Any other word follows the
failure arc, which backs off to the context without its oldest word (Allauzen, Mohri and Roark, 2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loadsweep.llm.arrays import lengths_to_offsets

END_TOKEN = 0
"""End-of-text token, which also serves as the start token of the next text."""

# Tokens per lane. The stream is split into lanes that are traversed in lockstep.
_LANE = 128
_ODD_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model of the given `order`, with two-stage smoothing (Zhai and Lafferty, 2002).

    A context seen c times has interpolation weight `max_trust * c / (c + prior)`; the rest goes to the next shorter
    context. Unigrams use additive smoothing: `pseudo_count` is added for every training word and one unknown word.
    """

    order: int = 3
    max_trust: float = 0.5
    prior: float = 5.0
    pseudo_count: float = 0.1

    def __post_init__(self) -> None:
        if (
            self.order < 1
            or not 0 <= self.max_trust <= 1
            or self.prior <= 0
            or self.pseudo_count <= 0
        ):
            raise ValueError(
                "order, prior and pseudo_count must be positive, and max_trust from 0 to 1"
            )


def distinct_ngrams(
    tokens: np.ndarray, word_hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the distinct n-grams of length `n` in a token stream that starts with `END_TOKEN`.

    Returns their sorted 64-bit hashes, which are stable across blocks, and the index of the n-gram ending at each
    position, or -1 if there is none. N-grams never cross text boundaries.
    """
    hashes = token_hashes = word_hashes[tokens]
    valid = np.ones(len(tokens), bool)
    for length in range(2, n + 1):
        context_hashes = np.roll(hashes, 1) * _ODD_MULTIPLIERS[0]
        hashes = (context_hashes ^ (context_hashes >> 32)) * _ODD_MULTIPLIERS[
            1
        ] + token_hashes
        valid = np.append(
            False, valid[:-1] & ((tokens[:-1] != END_TOKEN) | (length == 2))
        )
    ending_at = np.full(len(tokens), -1, np.int32)
    if n == 1:
        keys, inverse = np.unique(word_hashes, return_inverse=True)
        ending_at[:] = inverse[tokens]
    else:
        keys, ending_at[valid] = np.unique(hashes[valid], return_inverse=True)
    return keys, ending_at


class Ngrams:
    """An index of all n-grams in a token stream up to a given order, with ids assigned by length and then by hash.

    `ending_at[n - 1]` holds the id of the n-gram ending at each position, or -1 if there is none.
    """

    def __init__(self, tokens: np.ndarray, word_hashes: np.ndarray, order: int) -> None:
        self.tokens = tokens
        self.ending_at = np.empty((order, len(tokens)), np.int32)
        id_offset = 0
        for n in range(order):
            keys, ending_at = distinct_ngrams(tokens, word_hashes, n + 1)
            self.ending_at[n] = np.where(ending_at < 0, -1, ending_at + id_offset)
            id_offset += len(keys)


class BackoffAutomaton:
    """A backoff automaton with log10 probability weights. State ids are n-gram ids, then the root (empty context)."""

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        tokens: int,
        vocab_size: int,
        model: NgramModel,
    ) -> None:
        """Smooth the n-gram `counts` from a training corpus of length `tokens` with `vocab_size` distinct words."""
        self._root = root = len(counts)
        self._order = model.order
        freqs = np.append(counts, 0)
        sources, targets = np.full((2, root), root, np.int32)
        self._failure = np.full(root + 1, root, np.int32)
        labels = np.zeros(root, np.int32)
        probs = np.zeros(root)
        backoff_weights = 1 - model.max_trust * freqs / (freqs + model.prior)
        for n, ending_at in enumerate(ngrams.ending_at):
            positions = np.flatnonzero(
                (ending_at >= 0) & ((freqs[ending_at] > 0) | (n == 0))
            )
            ids = ending_at[positions]
            labels[ids] = ngrams.tokens[positions]
            if n == 0:
                probs[ids] = (freqs[ids] + model.pseudo_count) / (
                    tokens + model.pseudo_count * (vocab_size + 1)
                )
            else:
                sources[ids] = context_ids = ngrams.ending_at[n - 1, positions - 1]
                self._failure[ids] = suffix_ids = ngrams.ending_at[n - 1, positions]
                discounted_probs = (
                    (1 - backoff_weights[context_ids]) * freqs[ids] / freqs[context_ids]
                )
                probs[ids] = (
                    discounted_probs + backoff_weights[context_ids] * probs[suffix_ids]
                )
            is_state = (freqs[ids] > 0) & (n + 1 < model.order)
            targets[ids] = np.where(is_state, ids, self._failure[ids])
        targets[labels == END_TOKEN] = targets[ngrams.ending_at[0, 0]]

        arcs = np.flatnonzero(probs)
        keys = sources[arcs].astype(np.int64) << 32 | labels[arcs]
        order = np.argsort(keys)
        self._arcs = keys[order]
        self._targets = targets[arcs[order]]
        self._weights = np.log10(probs[arcs[order]])
        self._failure_weights = np.log10(backoff_weights)

    def word_weights(self) -> np.ndarray:
        """Return unigram weights indexed by token. These are the arcs from the root, which has one for every token."""
        return self._weights[self._arcs.searchsorted(self._root << 32) :]

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token in place, following failure arcs as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = states[pending] << 32 | tokens[pending]
            # Sort the keys so that consecutive binary searches share their first steps.
            order = np.argsort(keys)
            keys, pending = keys[order], pending[order]
            arcs = self._arcs.searchsorted(keys)
            found = self._arcs[arcs] == keys
            current_states = states[pending]
            weights[pending] += np.where(
                found, self._weights[arcs], self._failure_weights[current_states]
            )
            states[pending] = np.where(
                found, self._targets[arcs], self._failure[current_states]
            )
            pending = pending[~found]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a left-to-right traversal of the stream.

        A state depends only on the last `order - 1` tokens, so warming up each lane on that many preceding tokens
        reproduces the final state of the previous lane.
        """
        warmup = self._order - 1
        num_lanes = -(-len(tokens) // _LANE)
        padded = np.pad(
            tokens, (warmup, num_lanes * _LANE - len(tokens)), constant_values=END_TOKEN
        )
        states = np.full(num_lanes, self._root, np.int64)
        weights = [
            self.step(states, padded[offset::_LANE][:num_lanes])
            for offset in range(warmup + _LANE)
        ]
        return np.stack(weights[warmup:], axis=1).ravel()[: len(tokens)]


def sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum per-token `values` by text. `lengths` holds each text's token count, including its end token."""
    return np.add.reduceat(values[1:], lengths_to_offsets(lengths)[:-1])
