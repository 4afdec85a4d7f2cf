"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Inputs are batches of byte windows with shape (position, window). Both directions are computed in the same time step.
"""

from __future__ import annotations

import numpy as np

from riskward.llm.descent import Adam, Parameters, sigmoid, sum_rows_by

# Pads the last window of a text. Its embedding is zero, so the backward state stays zero until the first real byte.
PAD = 256
_VOCAB_SIZE = PAD + 1


def initial(hidden_size: int, num_labels: int, rng: np.random.Generator) -> Parameters:
    """Return randomly initialised parameters.

    In ``inputs`` and ``recurrent``, axis 0 is (update gate, reset gate, candidate) and axis 1 is the direction.
    """
    parameters = {
        "inputs": rng.normal(0, 0.3, (3, 2, _VOCAB_SIZE, hidden_size)),
        "recurrent": rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
        "output": rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size)),
        "bias": np.zeros(num_labels),
    }
    parameters["inputs"][0] -= 1
    parameters["inputs"][:, :, PAD] = 0
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def predict_probabilities(parameters: Parameters, windows: np.ndarray) -> np.ndarray:
    """Return per-byte label probabilities with shape (position, label, window). Padding positions are zero."""
    return _softmax(
        parameters,
        _compute_hidden_states(parameters, _bidirectional_indices(windows)),
        windows,
    )


def gradients(
    parameters: Parameters, windows: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss, using each window's label for all of its bytes."""
    indices = _bidirectional_indices(windows)
    cache = []
    states = _compute_hidden_states(parameters, indices, cache)
    d_logits = _softmax(parameters, states, windows)
    d_logits[:, labels, np.arange(len(labels))] -= windows != PAD
    d_logits /= np.count_nonzero(windows != PAD)
    d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states_from_output = d_directional_logits.mT @ parameters["output"]

    d_embeddings = np.empty((3, *states.shape), states.dtype)
    d_recurrent = np.zeros_like(parameters["recurrent"])
    d_state = np.zeros_like(states[0])
    for position, (prev_state, (update, reset), hidden_proj, candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + d_states_from_output[position]
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_gates = np.stack(
            [d_update, d_candidate * hidden_proj * reset * (1 - reset), d_candidate]
        )
        d_embeddings[:, position] = d_gates
        d_gates[2] *= reset
        d_recurrent += prev_state.mT @ d_gates
        d_state = d_state * (1 - update) + (d_gates @ parameters["recurrent"].mT).sum(
            axis=0
        )

    d_inputs = np.stack(
        [sum_rows_by(indices, d_gate, 2 * _VOCAB_SIZE) for d_gate in d_embeddings]
    )
    d_inputs = d_inputs.reshape(parameters["inputs"].shape)
    d_inputs[:, :, PAD] = 0
    d_output = (d_directional_logits @ states).sum(axis=0)
    return {
        "inputs": d_inputs,
        "recurrent": d_recurrent,
        "output": d_output,
        "bias": d_logits.sum(axis=(0, 2)),
    }


def train(
    windows: np.ndarray, labels: np.ndarray, hidden_size: int, steps: int, seed: int
) -> Parameters:
    """Train the network on mini-batches of 64 windows, drawn with class-balanced sampling."""
    rng = np.random.default_rng(seed)
    counts = np.bincount(labels)
    parameters = initial(hidden_size, len(counts), rng)
    optimiser = Adam(parameters)
    for step, batch in enumerate(
        rng.choice(len(labels), (steps, 64), p=1 / counts[labels] / len(counts))
    ):
        optimiser.step(
            gradients(parameters, windows[:, batch], labels[batch]),
            0.03 * (1 - step / steps),
        )
    return parameters


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the embedding table, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _compute_hidden_states(
    parameters: Parameters, indices: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden state after each step. If given, ``cache`` collects the activations for backpropagation."""
    embeddings = parameters["inputs"].reshape(3, 2 * _VOCAB_SIZE, -1)
    states = np.empty((*indices.shape, embeddings.shape[-1]), embeddings.dtype)
    state = np.zeros_like(states[0])
    for step, step_indices in enumerate(indices):
        preactivations = embeddings.take(step_indices, axis=1)
        hidden_proj = state @ parameters["recurrent"]
        preactivations[:2] += hidden_proj[:2]
        gates = sigmoid(preactivations[:2])
        preactivations[2] += gates[1] * hidden_proj[2]
        candidate = np.tanh(preactivations[2])
        if cache is not None:
            cache.append((state, gates, hidden_proj[2], candidate))
        state = np.add(state, gates[0] * (candidate - state), out=states[step])
    return states


def _softmax(
    parameters: Parameters, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    directional_logits = parameters["output"] @ states.mT
    logits = (
        directional_logits[:, 0]
        + directional_logits[::-1, 1]
        + parameters["bias"][:, None]
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * (
        (windows != PAD)[:, None] / exp_logits.sum(axis=1, keepdims=True)
    )
