"""A character-level bidirectional LSTM with a CRF output layer (Lample et al., 2016).

The last array axis is the batch axis, with one entry per window. Both directions are computed together along a
separate axis, with the backward direction running on the reversed windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from loadsweep.llm import training
from loadsweep.llm.training import Parameters

ALPHABET_SIZE = 129
"""The ASCII characters, plus one code shared by all non-ASCII characters."""

_EMBEDDING_DIM = 7


def init_weights(
    rng: np.random.Generator, hidden_size: int, num_tags: int
) -> Parameters:
    """Initialize the weights. The gate order is input, forget, output, candidate; the last input is the bias."""
    gates = training.random_weights(
        rng, 2, 4 * hidden_size, _EMBEDDING_DIM + hidden_size + 1
    )
    gates[:, hidden_size : 2 * hidden_size, -1] = 2
    return {
        "embedding": rng.normal(0, 0.3, (_EMBEDDING_DIM, ALPHABET_SIZE)).astype(
            np.float32
        ),
        "gates": gates,
        "output": training.random_weights(rng, 2, num_tags, hidden_size),
        "transitions": 2 * np.eye(num_tags, dtype=np.float32),
    }


def _softsign(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Apply softsign, which works as well as tanh at a fraction of the cost (Glorot and Bengio, 2010)."""
    divisor = np.abs(values)
    divisor += 1
    return np.divide(values, divisor, out=out)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def _stack_directions(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _steps(weights: Parameters, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield both directions' inputs, gates, cell and hidden state per character. The next step overwrites them."""
    hidden_size = weights["output"].shape[2]
    batch_size = codes.shape[1]
    dtype = weights["gates"].dtype
    gate_weights = weights["gates"]
    inputs = np.zeros((2, gate_weights.shape[2], batch_size), dtype)
    inputs[:, -1] = 1
    gates = np.empty((2, 4, hidden_size, batch_size), dtype)
    cell = np.zeros((2, hidden_size, batch_size), dtype)
    flat_gates = gates.reshape(2, -1, batch_size)
    sigmoids = gates[:, :3]
    embeddings = weights["embedding"].T.copy()
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    for step_codes in _stack_directions(codes):
        inputs[:, :_EMBEDDING_DIM] = embeddings.take(step_codes, axis=0).swapaxes(1, 2)
        _softsign(np.matmul(gate_weights, inputs, out=flat_gates), out=flat_gates)
        sigmoids *= 0.5
        sigmoids += 0.5
        cell *= forget_gate
        cell += input_gate * candidate
        hidden_state = _softsign(cell)
        hidden_state *= output_gate
        yield inputs, gates, cell, hidden_state
        inputs[:, _EMBEDDING_DIM:-1] = hidden_state


def _sum_directions(scores: np.ndarray) -> np.ndarray:
    return scores[:, 0] + scores[::-1, 1]


def compute_emissions(weights: Parameters, codes: np.ndarray) -> np.ndarray:
    """Return emission scores of shape (position, tag, window) for `codes` of shape (position, window)."""
    output_weights = weights["output"]
    scores = np.empty(
        (len(codes), *output_weights.shape[:2], codes.shape[1]), output_weights.dtype
    )
    for step, (*_, hidden_state) in enumerate(_steps(weights, codes)):
        np.matmul(output_weights, hidden_state, out=scores[step])
    return _sum_directions(scores)


def viterbi_forward(
    scores: np.ndarray, transitions: np.ndarray, prev_scores: np.ndarray | None = None
) -> np.ndarray:
    """Return the score of the best path ending at each position and tag, continuing from `prev_scores` if given."""
    path_scores = scores.copy()
    for step in range(len(scores)):
        if prev_scores is not None:
            path_scores[step] += (prev_scores[:, None] + transitions[:, :, None]).max(
                axis=0
            )
        prev_scores = path_scores[step]
    return path_scores


def viterbi_backtrack(
    path_scores: np.ndarray, transitions: np.ndarray, next_tags: np.ndarray
) -> np.ndarray:
    """Return the tags on each window's best path, where `next_tags` holds the tag that follows each window."""
    tags = np.empty((len(path_scores), path_scores.shape[2]), np.int8)
    for step in reversed(range(len(path_scores))):
        tags[step] = next_tags = (path_scores[step] + transitions[:, next_tags]).argmax(
            axis=0
        )
    return tags


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using the scaled forward-backward algorithm."""
    probs = training.softmax(scores, axis=1)
    exp_trans = np.exp(transitions)
    forward = probs.copy()
    backward = np.ones_like(probs)
    scale = np.ones_like(probs[:, :1])
    for step in range(1, len(probs)):
        forward[step] *= exp_trans.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    probs /= scale
    for step in range(len(probs) - 1, 0, -1):
        backward[step - 1] = exp_trans @ (probs[step] * backward[step])
    observed = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(
        scores.dtype
    )
    expected_trans = exp_trans * (
        forward[:-1] @ (probs * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    return forward * backward - observed, expected_trans - (
        observed[:-1] @ observed[1:].swapaxes(1, 2)
    ).sum(axis=0)


def gradients(weights: Parameters, codes: np.ndarray, tags: np.ndarray) -> Parameters:
    """Compute gradients of the per-character negative log-likelihood of `tags` by backpropagation through time."""
    snapshots = ([array.copy() for array in step] for step in _steps(weights, codes))
    inputs, gates, cells, states = map(np.stack, zip(*snapshots))
    d_scores, d_transitions = _crf_gradients(
        _sum_directions(weights["output"] @ states), weights["transitions"], tags
    )
    d_scores = _stack_directions(d_scores)
    d_states = weights["output"].swapaxes(1, 2) @ d_scores

    # Derivative of the cell state (the hidden state, for the output gate) with respect to each gate's pre-activation.
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    cell_activations = _softsign(cells)
    d_gates = _softsign_derivative(2 * gates - 1) / 2
    d_gates[:, :, 0] *= candidate
    d_gates[0, :, 1] = 0
    d_gates[1:, :, 1] *= cells[:-1]
    d_gates[:, :, 2] *= cell_activations
    d_gates[:, :, 3] = input_gate * _softsign_derivative(candidate)
    d_state_d_cell = output_gate * _softsign_derivative(cell_activations)

    d_gates_flat = d_gates.reshape(len(codes), 2, -1, codes.shape[1])
    gate_weights_t = weights["gates"].swapaxes(1, 2).copy()
    d_inputs = np.empty_like(inputs)
    d_cell = np.zeros_like(cells[0])
    d_recurrent = 0
    for step in reversed(range(len(codes))):
        d_state = d_states[step] + d_recurrent
        d_cell += d_state * d_state_d_cell[step]
        d_gates[step, :, :2] *= d_cell[:, None]
        d_gates[step, :, 2] *= d_state
        d_gates[step, :, 3] *= d_cell
        d_recurrent = np.matmul(gate_weights_t, d_gates_flat[step], out=d_inputs[step])[
            :, _EMBEDDING_DIM:-1
        ]
        d_cell *= forget_gate[step]

    d_embedded = _sum_directions(d_inputs[:, :, :_EMBEDDING_DIM]).swapaxes(0, 1)
    totals = {
        "embedding": training.embedding_gradient(codes, d_embedded, ALPHABET_SIZE),
        "gates": (d_gates_flat @ inputs.swapaxes(2, 3)).sum(axis=0),
        "output": (d_scores @ states.swapaxes(2, 3)).sum(axis=0),
        "transitions": d_transitions,
    }
    return {name: total / codes.size for name, total in totals.items()}
