"""Language identification with a small byte-level convolutional neural network.

Filters of several widths are convolved over the byte embeddings of a fixed-length window, followed by max pooling and
a softmax over languages. Windows cover the full text, and their logits are averaged, weighted by window length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.llm import training
from loadsweep.llm.arrays import lengths_to_offsets, concat_ranges
from loadsweep.llm.tasks import map_texts, sanitize_text

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8000
EXCERPT_CHARS = 1024

WINDOW = 128
KERNEL_WIDTHS = (2, 3, 5)
_EMBEDDING_DIM = 8
_PADDING_ID = 256
# Use the minimum overlap that keeps every kernel-width byte sequence within a single window.
_STRIDE = WINDOW - max(KERNEL_WIDTHS) + 1
_WINDOW_BATCH_SIZE = 32
_BATCH_BYTES = 2 * 1024 * 1024
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageNetwork:
    """A language classifier: its class labels (`languages`) and a few kilobytes of weights."""

    languages: tuple[str, ...]
    weights: training.Parameters

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, str]], filters: int, steps: int, seed: int
    ) -> LanguageNetwork:
        """Train on (language, text) pairs, sampling languages uniformly and including short windows."""
        rng = np.random.default_rng(seed)
        languages = tuple(sorted({language for language, _ in examples}))
        weights = {
            f"filters_{w}": training.random_weights(rng, filters, w * _EMBEDDING_DIM)
            for w in KERNEL_WIDTHS
        }
        weights["embedding"] = rng.normal(
            0, 0.5, (_EMBEDDING_DIM, _PADDING_ID + 1)
        ).astype(np.float32)
        weights["output"] = training.random_weights(
            rng, len(languages), filters * len(KERNEL_WIDTHS)
        )
        weights["bias"] = np.zeros((len(languages), 1), np.float32)
        network = cls(languages, weights)
        texts_by_language: dict[str, list[np.ndarray]] = {
            language: [] for language in languages
        }
        for language, text in examples:
            texts_by_language[language].append(np.frombuffer(text.encode(), np.uint8))

        def compute_batch_gradients() -> training.Parameters:
            labels = rng.integers(len(languages), size=_WINDOW_BATCH_SIZE)
            windows = np.full((WINDOW, len(labels)), _PADDING_ID)
            for column, (label, text_frac, start_frac, size_frac) in enumerate(
                zip(labels, *rng.random((3, len(labels))))
            ):
                texts = texts_by_language[languages[label]]
                text = texts[int(text_frac * len(texts))]
                length = min(WINDOW, 8 + int(3 * size_frac * WINDOW))
                excerpt = text[int(start_frac * max(1, len(text) - length + 1)) :][
                    :length
                ]
                windows[: len(excerpt), column] = excerpt
            return network.gradients(windows, labels)

        training.optimize_with_adam(
            weights,
            compute_batch_gradients,
            steps if len(languages) > 1 else 0,
            rate=0.01,
        )
        return network

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedded input patches and the feature maps per kernel width, given one window per column."""
        embedded = self.weights["embedding"].take(windows, axis=1)
        patches = np.concatenate(
            [
                embedded[:, shift : shift + _STRIDE]
                for shift in range(max(KERNEL_WIDTHS))
            ]
        )
        patches = patches.reshape(len(patches), -1)
        feature_maps = [
            self.weights[f"filters_{w}"] @ patches[: w * _EMBEDDING_DIM]
            for w in KERNEL_WIDTHS
        ]
        return patches, [
            feature_map.reshape(len(feature_map), _STRIDE, -1)
            for feature_map in feature_maps
        ]

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(
            np.concatenate([feature_map.max(axis=1) for feature_map in feature_maps]), 0
        )
        return pooled, self.weights["output"] @ pooled + self.weights["bias"]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Return the logits for each language, given one byte window per column."""
        return self._classify(self._responses(windows)[1])[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> training.Parameters:
        """Compute the gradients of the mean cross-entropy loss."""
        patches, feature_maps = self._responses(windows)
        pooled, logits = self._classify(feature_maps)
        d_logits = training.softmax(logits, axis=0)
        d_logits[labels, np.arange(len(labels))] -= 1
        d_logits /= len(labels)
        grads = {
            "output": d_logits @ pooled.T,
            "bias": d_logits.sum(axis=1, keepdims=True),
        }
        d_pooled = np.split(
            self.weights["output"].T @ d_logits * (pooled > 0), len(KERNEL_WIDTHS)
        )
        d_patches = np.zeros_like(patches)
        for width, feature_map, d_max in zip(KERNEL_WIDTHS, feature_maps, d_pooled):
            d_feature_map = np.zeros_like(feature_map)
            np.put_along_axis(
                d_feature_map,
                feature_map.argmax(axis=1, keepdims=True),
                d_max[:, None],
                axis=1,
            )
            d_feature_map = d_feature_map.reshape(len(feature_map), -1)
            grads[f"filters_{width}"] = (
                d_feature_map @ patches[: width * _EMBEDDING_DIM].T
            )
            d_patches[: width * _EMBEDDING_DIM] += (
                self.weights[f"filters_{width}"].T @ d_feature_map
            )
        d_embedded = np.zeros((_EMBEDDING_DIM, *windows.shape), patches.dtype)
        for shift, d_slice in enumerate(
            d_patches.reshape(max(KERNEL_WIDTHS), _EMBEDDING_DIM, _STRIDE, -1)
        ):
            d_embedded[:, shift : shift + _STRIDE] += d_slice
        return grads | {
            "embedding": training.embedding_gradient(
                windows, d_embedded, _PADDING_ID + 1
            )
        }

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return one column of language probabilities per text, using all its windows. Texts must be non-empty."""
        encoded = [text.encode() for text in texts]
        sizes = np.array([len(text) for text in encoded])
        window_counts = -(-sizes // _STRIDE)
        starts = lengths_to_offsets(window_counts * _STRIDE + WINDOW - _STRIDE)
        padded = np.full(starts[-1], _PADDING_ID, np.int16)
        for start, text in zip(starts.tolist(), encoded):
            padded[start : start + len(text)] = np.frombuffer(text, np.uint8)
        windows = sliding_window_view(padded, WINDOW)[
            concat_ranges(starts[:-1], window_counts, _STRIDE)
        ]
        batches = (
            windows[i : i + _WINDOW_BATCH_SIZE].T
            for i in range(0, len(windows), _WINDOW_BATCH_SIZE)
        )
        logits = np.hstack([self.scores(batch) for batch in batches]) * (
            windows[:, :_STRIDE] != _PADDING_ID
        ).sum(axis=1)
        return training.softmax(
            np.add.reduceat(logits, lengths_to_offsets(window_counts)[:-1], axis=1)
            / sizes,
            axis=0,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language (`lang`) and its probability (`score`) for each text."""
        strings = texts.to_pylist()
        valid_rows = [row for row, text in enumerate(strings) if _LETTER.search(text)]
        languages = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        if valid_rows and self.languages:
            probs = self.probabilities([strings[row] for row in valid_rows])
            languages[valid_rows] = np.array(self.languages, object)[
                probs.argmax(axis=0)
            ]
            scores[valid_rows] = probs.max(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def train_language_network(
    labelled_docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    excerpt_chars: int | None = EXCERPT_CHARS,
    filters: int = 24,
    steps: int = 800,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageNetwork:
    """Train a network with `filters` filters per kernel width on a sample of the labelled documents.

    The sample is collected to the driver and limited to `max_rows` rows of `excerpt_chars` characters each (full texts
    if `excerpt_chars` is None). It is balanced by language and depends only on the texts and the seed. Rows with a null
    language or no letters are dropped; if no rows remain, the network has no languages.
    """
    text = sanitize_text(text_col)
    sample_hash = F.xxhash64(F.lit(seed), text)
    valid_docs = labelled_docs.filter(
        F.col(lang_col).isNotNull() & text.rlike(r"\p{L}")
    )
    columns = [training.sample_substring(text, sample_hash, excerpt_chars)]
    examples = training.balanced_sample(
        valid_docs, F.col(lang_col).cast("string"), sample_hash, columns, max_rows
    )
    return LanguageNetwork.fit(examples, filters, steps, seed)


def identify_languages(
    docs: DataFrame,
    network: LanguageNetwork,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct column with each text's most likely `lang` and its probability, `score`, without a shuffle.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the network has no languages. Ties are
    broken by language in code point order. Long texts are not truncated. Duplicate rows are preserved, empty input
    returns no rows, and an existing `output_col` is overwritten.
    """
    prediction = map_texts(
        docs.sparkSession,
        network.predict,
        text_col,
        "lang string, score double",
        _BATCH_BYTES,
    )
    return docs.withColumn(output_col, prediction)
