"""Tag full texts with the BiLSTM-CRF, using overlapping sliding windows.

Each window is first decoded independently. Adjacent windows with detections could disagree or split a span, so each
character takes its scores from the window whose core contains it. A single Viterbi path is then decoded over each
segment (a run of adjacent windows with detections), however long it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loadsweep.llm import training
from loadsweep.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from loadsweep.llm.pii import network
from loadsweep.llm.pii.examples import EXAMPLE_CHARS, Example
from loadsweep.llm.pii.patterns import KINDS, Span

WINDOW = 384
MARGIN = 24
_CORE = WINDOW - 2 * MARGIN
_WINDOW_BATCH_SIZE = 768
_TRAINING_BATCH_SIZE = 32
_MIN_STEPS = 600
# How often to train on roughly window-length sequences, and how many examples are concatenated to form each one.
_LONG_STEP_EVERY, _EXAMPLES_PER_WINDOW = 10, 4
# Tag 0 marks non-PII text, and tag i is the tagger's `kinds[i - 1]`.
_OUTSIDE_TAG = 0


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), network.ALPHABET_SIZE - 1
    ).astype(np.uint8)


@dataclass(frozen=True)
class Tagger:
    """A sequence tagger: the span `kinds` it predicts and its trained weights (a few kilobytes)."""

    kinds: tuple[str, ...]
    weights: training.Parameters

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        hidden_size: int = 12,
        steps: int | None = None,
        seed: int = 0,
    ) -> Tagger:
        """Train a network with `hidden_size` units per direction. Training is deterministic for the same arguments.

        The tagger learns the built-in `KINDS` and any others labelled in the examples, such as names or customer
        numbers. `steps` defaults to about one epoch for a large training set, or several for a small one.
        """
        if not examples or any(
            len(example.text) > EXAMPLE_CHARS for example in examples
        ):
            raise ValueError(
                f"training needs examples, of {EXAMPLE_CHARS} characters at most"
            )
        padded = "".join(example.text.ljust(EXAMPLE_CHARS + 1) for example in examples)
        codes = _encode_chars(padded).reshape(len(examples), -1)
        kinds = (
            *KINDS,
            *sorted(
                {span.kind for example in examples for span in example.spans}
                - set(KINDS)
            ),
        )
        tags = np.zeros(codes.shape, np.int8)
        for row, example in enumerate(examples):
            for kind, start, end in example.spans:
                tags[row, start:end] = kinds.index(kind) + 1
        rng = np.random.default_rng(seed)
        weights = network.init_weights(rng, hidden_size, len(kinds) + 1)
        examples_per_sequence = cycle(
            [1] * (_LONG_STEP_EVERY - 1) + [_EXAMPLES_PER_WINDOW]
        )

        def compute_gradients() -> training.Parameters:
            # If the network is trained only on short sequences, its state drifts over a full window.
            rows = rng.integers(
                len(examples), size=(_TRAINING_BATCH_SIZE, next(examples_per_sequence))
            )
            return network.gradients(
                weights,
                *(array[rows].reshape(len(rows), -1).T for array in (codes, tags)),
            )

        steps = (
            max(_MIN_STEPS, len(examples) // _TRAINING_BATCH_SIZE)
            if steps is None
            else steps
        )
        training.optimize_with_adam(weights, compute_gradients, steps, rate=0.03)
        return cls(kinds, weights)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans, sorted by start. Windows never cross texts, so batching does not affect results."""
        lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = -(-lengths // _CORE)
        widths = window_counts * _CORE + 2 * MARGIN
        padded = "".join(
            (" " * MARGIN + text).ljust(width)
            for text, width in zip(texts, widths.tolist())
        )
        text_starts = lengths_to_offsets(widths)[:-1]
        starts, scores = self._findings(
            _encode_chars(padded), concat_ranges(text_starts, window_counts, _CORE)
        )
        rows = np.searchsorted(text_starts, starts, "right") - 1
        segment_starts = np.flatnonzero(
            run_start_mask(starts - _CORE * np.arange(len(starts)))
        )
        tags = self._reconcile(scores, segment_starts)

        spans: list[list[Span]] = [[] for _ in texts]
        for first, segment_tags in zip(
            segment_starts, np.split(tags, segment_starts[1:])
        ):
            row, path = rows[first], segment_tags.ravel()
            run_starts = np.flatnonzero(run_start_mask(path))
            bounds = np.minimum(
                starts[first] - text_starts[row] + np.append(run_starts, len(path)),
                lengths[row],
            ).tolist()
            runs = zip(path[run_starts].tolist(), bounds, bounds[1:])
            spans[row] += [
                Span(self.kinds[tag - 1], start, end)
                for tag, start, end in runs
                if tag and start < end
            ]
        return spans

    def _findings(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode every window and return the start offsets and core scores of those whose best path contains a span."""
        transitions = self.weights["transitions"]
        positive_starts = [starts[:0]]
        positive_scores = [np.empty((_CORE, len(transitions), 0), np.float32)]
        for batch_starts in (
            np.array_split(starts, len(starts) // _WINDOW_BATCH_SIZE + 1)
            if len(starts)
            else []
        ):
            scores = network.compute_emissions(
                self.weights, sliding_window_view(codes, WINDOW)[batch_starts].T
            )
            # Shift the scores so that the path with no spans totals exactly zero.
            scores -= scores[:, [_OUTSIDE_TAG]]
            has_span = (
                network.viterbi_forward(
                    scores, transitions - transitions[_OUTSIDE_TAG, _OUTSIDE_TAG]
                )[-1].max(axis=0)
                > 0
            )
            positive_starts.append(batch_starts[has_span])
            positive_scores.append(scores[MARGIN:-MARGIN, :, has_span])
        return np.concatenate(positive_starts), np.concatenate(positive_scores, axis=2)

    def _reconcile(self, scores: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
        """Return the per-window tags of each segment's best path, decoding the n-th windows of all segments at once."""
        transitions = self.weights["transitions"]
        num_windows = scores.shape[2]
        lengths = np.diff(segment_starts, append=num_windows)
        batches = [
            segment_starts[lengths > n] + n for n in range(lengths.max(initial=0))
        ]
        initial_scores = np.where(
            np.arange(len(transitions)) == _OUTSIDE_TAG, 0, -np.inf
        ).astype(np.float32)[:, None]
        for n, batch in enumerate(batches):
            prev_scores = scores[-1][:, batch - 1] if n else initial_scores
            scores[:, :, batch] = network.viterbi_forward(
                scores[:, :, batch], transitions, prev_scores - prev_scores.max(axis=0)
            )
        tags = np.empty((num_windows, _CORE), np.int8)
        next_tags = np.full(len(segment_starts), _OUTSIDE_TAG)
        for n, batch in reversed(list(enumerate(batches))):
            tags[batch] = network.viterbi_backtrack(
                scores[:, :, batch], transitions, next_tags[lengths > n]
            ).T
            next_tags[lengths > n] = tags[batch, 0]
        return tags
