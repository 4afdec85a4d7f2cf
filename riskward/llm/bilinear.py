"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

Each context token's embedding is multiplied by a position-specific matrix, and the sum predicts the next token's
embedding. Tokens are grouped into classes by frequency, and the softmax is factored as P(class) * P(token | class)
(Goodman, 2001), so normalisation takes a few hundred dot products regardless of vocabulary size. The logit of a
class or token is its dot product with the prediction plus its log frequency. The prediction's last component is
always 1, so the last component of each output embedding acts as a bias.

Each example is an n-gram: a row of context token ids followed by the target token id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from riskward.llm.descent import sigmoid
from riskward.llm.tokens import bounds_to_row_indices, run_bounds, sums

_NUM_CLASSES = 128
_NUM_NOISE_CLASSES = 8
# Number of examples that share noise classes, so their noise logits can be computed by matrix multiplication.
_GROUP_SIZE = 32
_MAX_BATCH_SIZE = 128 * _GROUP_SIZE
_MIN_STEPS = 16
_SCORE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LogBilinearNetwork:
    """The model architecture, for a vocabulary whose token ids are in descending order of ``frequencies``.

    All weights are stored in one matrix, which stacks the input embeddings, the output embeddings, the class
    embeddings and the position matrices.
    """

    frequencies: np.ndarray
    context: int
    dimensions: int

    @cached_property
    def class_bounds(self) -> np.ndarray:
        """Class boundaries with equal sums of square-root frequencies, which minimises the expected class size."""
        sqrt_freqs = np.sqrt(self.frequencies)
        return run_bounds(
            np.floor(
                (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * _NUM_CLASSES
            )
        )

    @cached_property
    def classes(self) -> np.ndarray:
        return bounds_to_row_indices(self.class_bounds)

    def parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the weights into views of the input, output and class embeddings and the position matrices."""
        vocab_size = len(self.frequencies)
        return np.split(
            weights,
            [vocab_size, 2 * vocab_size, len(weights) - self.context * self.dimensions],
        )

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        """Return initial weights that make the model equivalent to a unigram model."""
        inputs = rng.normal(0, 0.1, (len(self.frequencies), self.dimensions))
        outputs = np.zeros(
            (len(self.frequencies) + len(self.class_bounds) - 1, self.dimensions)
        )
        return np.vstack(
            [inputs, outputs, *[np.eye(self.dimensions) / 2] * self.context],
            dtype=np.float32,
        )

    def log_probabilities(self, weights: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each n-gram's target token, normalised over the full vocabulary."""
        _, outputs, class_outputs, _ = self.parts(weights)
        order = np.argsort(self.classes[ngrams[:, -1]].astype(np.uint8), kind="stable")
        ngrams, result = ngrams[order], np.empty(len(ngrams))
        batches = np.array_split(ngrams, len(ngrams) // _MAX_BATCH_SIZE + 1)
        class_ids = self.classes[ngrams[:, -1]]
        predicted = np.concatenate(
            [self._predict(weights, batch)[1] for batch in batches]
        )
        log_probs = _log_softmax(
            predicted,
            class_outputs,
            sums(self.frequencies, self.class_bounds),
            class_ids,
        )
        for start, end in pairwise(run_bounds(class_ids)):
            members = slice(*self.class_bounds[class_ids[start] : class_ids[start] + 2])
            targets = ngrams[start:end, -1] - members.start
            log_probs[start:end] += _log_softmax(
                predicted[start:end],
                outputs[members],
                self.frequencies[members],
                targets,
            )
        result[order] = log_probs
        return result

    def gradients(
        self,
        weights: np.ndarray,
        ngrams: np.ndarray,
        noise_classes: np.ndarray,
        noise_tokens: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the summed noise-contrastive loss, as row indices and their gradients.

        Each target class is contrasted with its group's row of ``noise_classes``, and each target token with one
        noise token from the same class. Noise is sampled by frequency, so the frequencies cancel out of the logits.
        """
        vocab_size, (context_vectors, predicted) = len(self.frequencies), self._predict(
            weights, ngrams
        )
        log_num_noise = np.float32(np.log(noise_classes.shape[1]))
        example_indices = (
            np.array(
                [self.classes[ngrams[:, -1]] + vocab_size, ngrams[:, -1], noise_tokens]
            )
            + vocab_size
        )
        shared_indices = noise_classes + 2 * vocab_size
        example_vectors = weights.take(example_indices, axis=0)
        shared_vectors = weights.take(shared_indices, axis=0)
        logits = np.einsum("knd,nd->kn", example_vectors, predicted) - np.float32(
            [[log_num_noise], [0], [0]]
        )
        grad_logits = sigmoid(logits) - np.float32([[1], [1], [0]])
        grouped = predicted.reshape(len(shared_indices), -1, self.dimensions)
        grad_shared_logits = sigmoid(shared_vectors @ grouped.mT - log_num_noise)

        grad_predicted = np.einsum("kn,knd->nd", grad_logits, example_vectors) + (
            grad_shared_logits.mT @ shared_vectors
        ).reshape(predicted.shape)
        grad_predicted[:, -1] = 0
        position_weights = self.parts(weights)[-1]
        return _sum_gradients_by_row(
            (ngrams[:, :-1], grad_predicted @ position_weights.T),
            (example_indices, grad_logits[:, :, None] * predicted),
            (shared_indices, grad_shared_logits @ grouped),
            (
                np.arange(len(weights) - len(position_weights), len(weights)),
                context_vectors.T @ grad_predicted,
            ),
        )

    def _predict(
        self, weights: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        context_vectors = weights.take(ngrams[:, :-1], axis=0).reshape(len(ngrams), -1)
        predicted = context_vectors @ self.parts(weights)[-1]
        predicted[:, -1] = 1
        return context_vectors, predicted


class AdagradTrainer:
    """Trains a copy of the weights with sparse row-wise Adagrad, updating only the rows that each batch uses."""

    def __init__(
        self,
        network: LogBilinearNetwork,
        weights: np.ndarray,
        rate: float,
        rng: np.random.Generator,
    ) -> None:
        self.weights = weights.copy()
        self._squares = np.full(len(weights), 0.1, np.float32)
        self._network = network
        self._rate = rate
        self._random = rng
        self._below = np.append(0, np.cumsum(network.frequencies))

    def learn(self, ngrams: np.ndarray) -> None:
        """Train for one epoch on the n-grams."""
        order = self._random.permutation(len(ngrams))
        classes = self._network.classes
        class_cdf = self._below[self._network.class_bounds]
        for batch_indices in filter(
            len, np.array_split(order, max(len(order) // _MAX_BATCH_SIZE, _MIN_STEPS))
        ):
            n_groups = -(-len(batch_indices) // _GROUP_SIZE)
            batch = ngrams.take(
                np.resize(batch_indices, n_groups * _GROUP_SIZE), axis=0
            )
            cdf_start = class_cdf[classes[batch[:, -1]]]
            class_mass = np.diff(class_cdf)[classes[batch[:, -1]]]
            noise_classes = np.searchsorted(
                class_cdf[1:-1], self._random.random((n_groups, _NUM_NOISE_CLASSES))
            )
            noise_tokens = np.searchsorted(
                self._below[1:-1],
                cdf_start + class_mass * self._random.random(len(batch)),
            )
            rows, gradients = self._network.gradients(
                self.weights, batch, noise_classes, noise_tokens
            )
            self._squares[rows] += (
                np.einsum("nd,nd->n", gradients, gradients) / gradients.shape[1]
            )
            gradients *= (self._rate / np.sqrt(self._squares[rows]))[:, None]
            _as_records(self.weights).put(
                rows, _as_records(self.weights.take(rows, axis=0) - gradients)
            )


def _as_records(matrix: np.ndarray) -> np.ndarray:
    """Return a view with each row as a single element, so NumPy can copy a whole row at once."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")


def _sum_gradients_by_row(
    *sparse_grads: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (row indices, gradients) pairs into the distinct row indices and the summed gradient of each."""
    sorted_rows = np.sort(
        np.concatenate([rows.ravel() for rows, _ in sparse_grads], dtype=np.int32)
    )
    rows = sorted_rows[run_bounds(sorted_rows)[:-1]].astype(np.intp)
    row_to_slot = np.empty(sorted_rows[-1] + 1, np.intp)
    row_to_slot[rows] = np.arange(len(rows))
    # Use NumPy's built-in dtype: unpickled arrays carry a copy of it, which makes ``add.at`` ten times slower.
    total = np.zeros(
        (len(rows), sparse_grads[-1][1].shape[-1]), sparse_grads[-1][1].dtype.type
    )
    # View the values as complex numbers to add two at a time.
    packed = total if total.shape[1] % 2 else total.view(f"c{2 * total.itemsize}")
    flat_indices = np.arange(packed.size).reshape(packed.shape)
    for indices, gradients in sparse_grads:
        np.add.at(
            packed.ravel(),
            flat_indices.take(row_to_slot[indices], axis=0).ravel(),
            gradients.ravel().view(packed.dtype),
        )
    return rows, total


def _log_softmax(
    predicted: np.ndarray,
    outputs: np.ndarray,
    frequencies: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    outputs = np.column_stack(
        [outputs[:, :-1], outputs[:, -1] + np.log(frequencies / frequencies.sum())]
    )
    outputs, ones = outputs.astype(predicted.dtype), np.ones(
        len(outputs), predicted.dtype
    )
    outputs_base2 = np.ascontiguousarray(outputs.T) / math.log(2)
    batches = np.array_split(
        predicted, len(predicted) * len(outputs) // _SCORE_BATCH_SIZE + 1
    )
    # Noise-contrastive training keeps the normalisers near one, so there is no need to subtract the max logit.
    normalisers = np.concatenate(
        [
            np.exp2(logits := batch @ outputs_base2, out=logits) @ ones
            for batch in batches
        ]
    )
    return np.einsum("nd,nd->n", predicted, outputs.take(targets, axis=0)) - np.log(
        normalisers
    )
