"""A log-bilinear network (Mnih and Hinton, 2007) trained by noise-contrastive estimation (Mnih and Teh, 2012).

The network predicts a symbol from the previous two. Their embeddings are multiplied by per-position
matrices and summed, and a symbol's score is the dot product of the result with its target embedding.
"""

from __future__ import annotations

import numpy as np

END_SYMBOL = 0
_BATCH_TOKENS = 1024
# Small inputs use smaller batches, down to this minimum size, to reach this minimum number of steps.
_LEAST_BATCH_TOKENS, _LEAST_STEPS = 64, 256
_NOISE_SYMBOLS = 32


def build_contexts(symbols: np.ndarray) -> np.ndarray:
    """Return the two symbols preceding each symbol, nearest first. Each text must end with ``END_SYMBOL``.

    ``END_SYMBOL`` also pads the start of each text, so contexts never cross text boundaries.
    """
    previous = np.roll(symbols, 1)
    return np.stack(
        [previous, np.where(previous == END_SYMBOL, END_SYMBOL, np.roll(symbols, 2))],
        axis=1,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _add_rows(matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    width = matrix.shape[1]
    flat_indices = row_indices.reshape(-1, 1).astype(np.intp) * width + np.arange(width)
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())


class LogBilinear:
    """Model weights as views of a flat ``parameters`` vector. Scores are relative to the unigram ``prior``."""

    def __init__(
        self, parameters: np.ndarray, prior: np.ndarray, dimensions: int
    ) -> None:
        self.parameters = parameters
        self.prior = prior
        self.dimensions = dimensions
        self.biases = parameters[: len(prior)]
        matrices = parameters[len(prior) :].reshape(-1, dimensions)
        self.context_vectors, self.target_vectors, self.positions = np.split(
            matrices, [len(prior), 2 * len(prior)]
        )

    def __reduce__(self) -> tuple:
        return LogBilinear, (self.parameters, self.prior, self.dimensions)

    @classmethod
    def untrained(cls, prior: np.ndarray, dimensions: int, seed: int) -> LogBilinear:
        """Create a network that predicts ``prior`` in every context."""
        n_parameters = len(prior) + 2 * (len(prior) + dimensions) * dimensions
        network = cls(np.zeros(n_parameters, np.float32), prior, dimensions)
        network.context_vectors[:] = np.random.default_rng(seed).normal(
            0, 0.1, network.context_vectors.shape
        )
        network.positions[:] = np.tile(np.eye(dimensions), (2, 1)) / 2
        return network

    def replaced(self, parameters: np.ndarray) -> LogBilinear:
        """Return a network of the same shape with a copy of ``parameters``."""
        return LogBilinear(parameters.astype(np.float32), self.prior, self.dimensions)

    def trained(
        self, symbols: np.ndarray, learning_rate: float, rng: np.random.Generator
    ) -> LogBilinear:
        """Return a copy of the network trained with AdaGrad for one epoch over ``symbols`` in random order."""
        network = self.replaced(self.parameters)
        gradient = self.replaced(self.parameters)
        squared_grad_sum = np.full_like(self.parameters, 0.01)
        # Lower the learning rate for the biases (already calibrated) and position matrices (affect every prediction).
        learning_rates = self.replaced(np.full_like(self.parameters, learning_rate))
        learning_rates.biases *= 0.1
        learning_rates.positions *= 0.2
        contexts = build_contexts(symbols)
        order = rng.permutation(len(symbols))
        n_steps = max(
            len(order) // _BATCH_TOKENS + 1,
            min(len(order) // _LEAST_BATCH_TOKENS, _LEAST_STEPS),
        )
        batches = np.array_split(order, n_steps)
        noise_samples = rng.choice(
            len(self.prior), (len(batches), _NOISE_SYMBOLS), p=self.prior
        )
        for batch, noise in zip(batches, noise_samples):
            network.contrast(contexts[batch], symbols[batch], noise, gradient)
            squared_grad_sum += np.square(gradient.parameters)
            network.parameters += (
                learning_rates.parameters
                * gradient.parameters
                / np.sqrt(squared_grad_sum)
            )
        return network

    def contrast(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        gradient: LogBilinear,
    ) -> None:
        """Write the gradient of the NCE log-likelihood to ``gradient``, sharing ``noise`` samples across targets."""
        inputs = self.context_vectors.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ self.positions
        target_embeddings = self.target_vectors.take(targets, axis=0)
        noise_embeddings = self.target_vectors[noise]
        log_odds = np.log(len(noise), dtype=np.float32)
        target_score_grad = _sigmoid(
            log_odds
            - np.einsum("ij,ij->i", predicted, target_embeddings)
            - self.biases[targets]
        )
        noise_score_grad = -_sigmoid(
            predicted @ noise_embeddings.T + (self.biases[noise] - log_odds)
        )
        predicted_grad = (
            target_score_grad[:, None] * target_embeddings
            + noise_score_grad @ noise_embeddings
        )

        gradient.parameters.fill(0)
        np.add.at(gradient.biases, targets, target_score_grad)
        np.add.at(gradient.biases, noise, noise_score_grad.sum(axis=0))
        _add_rows(
            gradient.target_vectors, targets, target_score_grad[:, None] * predicted
        )
        _add_rows(gradient.target_vectors, noise, noise_score_grad.T @ predicted)
        _add_rows(gradient.context_vectors, contexts, predicted_grad @ self.positions.T)
        gradient.positions[:] = inputs.T @ predicted_grad

    def log_normalisers(self) -> np.ndarray:
        """Return the log-sum-exp of all symbol scores for every context.

        A score is a sum of one term per position, so a single matrix product gives the sums for all contexts.
        """
        factors, shifts = [], []
        for position_matrix in np.split(self.positions, 2):
            terms = self.context_vectors @ position_matrix @ self.target_vectors.T
            shifts.append(terms.max(axis=1, keepdims=True))
            terms -= shifts[-1]
            factors.append(np.exp(terms, out=terms))
        factors[0] *= (self.prior * np.exp(self.biases)).astype(np.float32)
        sums = factors[0] @ factors[1].T
        np.log(sums, out=sums)
        sums += shifts[0]
        sums += shifts[1].T
        return sums

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, normalised over all symbols."""
        scores = (np.log(self.prior) + self.biases)[targets] - log_normalisers[
            contexts[:, 0], contexts[:, 1]
        ]
        for start in range(0, len(targets), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            inputs = self.context_vectors.take(contexts[batch], axis=0).reshape(
                -1, 2 * self.dimensions
            )
            target_embeddings = self.target_vectors.take(targets[batch], axis=0)
            scores[batch] += np.einsum(
                "ij,ij->i", inputs @ self.positions, target_embeddings
            )
        return scores
