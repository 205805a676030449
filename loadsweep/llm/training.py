"""Shared training utilities for the small neural networks: bounded sampling of labelled rows and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_CLASSES = 4096

Parameters = dict[str, np.ndarray]


def balanced_sample(
    df: DataFrame,
    label: Column,
    row_hash: Column,
    columns: Sequence[Column],
    limit: int,
) -> list[Row]:
    """Collect up to `limit` rows of the string `label` and `columns`, with a roughly equal quota per class.

    Selecting by lowest `row_hash` makes the sample and its order independent of partitioning.
    Duplicate rows share a hash and are deduplicated, so they cannot dominate the sample.
    """
    class_counts = (
        df.groupBy(label.alias("label")).count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"a classifier can learn {MAX_CLASSES} labels at most")
    if not class_counts:
        return []
    class_size = F.create_map(
        *(
            F.lit(value)
            for name, count in class_counts
            for value in (name, float(count))
        )
    )[label]
    approx_rank = F.pmod(row_hash, F.lit(1 << 52)) / (1 << 52) * class_size
    sample = df.filter(approx_rank < limit / len(class_counts)).select(
        F.struct(approx_rank, label, *columns).alias("row")
    )
    return [
        row[1:] for (row,) in sample.distinct().orderBy("row").limit(limit).collect()
    ]


def sample_substring(text: Column, seed: Column, length: int | None) -> Column:
    """Return `length` characters at an offset derived from `seed`, or the full text if shorter or `length` is None."""
    if length is None:
        return text
    start = F.pmod(F.xxhash64(seed), F.greatest(F.length(text) - length + 1, F.lit(1)))
    return text.substr(start.cast("int") + 1, F.lit(length))


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return normally distributed initial weights, scaled by the fan-in (the size of the last axis)."""
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


def optimize_with_adam(
    parameters: Parameters,
    grad_fn: Callable[[], Parameters],
    num_steps: int,
    rate: float,
) -> None:
    """Update `parameters` in place with Adam, clipping the gradient norm and decaying the learning rate at the end."""
    first_moment = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moment = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, num_steps + 1):
        grads = grad_fn()
        norm = max(1.0, sum(float((grad**2).sum()) for grad in grads.values()) ** 0.5)
        step_size = (
            rate
            * min(1.0, 3 * (1 - (step - 1) / num_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moment[name] += 0.1 * (grad / norm - first_moment[name])
            second_moment[name] += 0.01 * ((grad / norm) ** 2 - second_moment[name])
            parameters[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along `axis`."""
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


def embedding_gradient(
    indices: np.ndarray, grads: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Sum `grads` per embedding index. Features are on the first axis of both `grads` and the result."""
    return np.stack(
        [np.bincount(indices.ravel(), grad.ravel(), vocab_size) for grad in grads]
    ).astype(np.float32)
