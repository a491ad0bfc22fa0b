"""A log-bilinear trigram model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two previous words are projected by position-specific matrices and summed into a predicted
embedding. A word's score is its log unigram probability plus the dot product of its embedding with that prediction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CONTEXT_WORDS = 2

_NOISE_WORDS = 8
_TOKENS_SHARING_NOISE = 32
_BATCH_TOKENS = 16_384
_ADAGRAD_DAMPING = 10.0
_CONTEXTS_PER_PRODUCT = 512
_WORDS_PER_PRODUCT = 512


class Examples(NamedTuple):
    """Word embedding indices of the target tokens, and context embedding indices for each context position."""

    targets: np.ndarray
    contexts: np.ndarray


class Weights(NamedTuple):
    """Target word embeddings, context word embeddings, and one projection matrix per context position."""

    words: np.ndarray
    contexts: np.ndarray
    positions: np.ndarray

    @classmethod
    def initial(
        cls, num_words: int, num_contexts: int, embedding_dim: int, seed: int
    ) -> Weights:
        """Initialise the weights so that the model is equivalent to the unigram model."""
        context_vectors = np.random.default_rng(seed).normal(
            0, 0.05, (num_contexts, embedding_dim)
        )
        positions = np.tile(np.eye(embedding_dim), (CONTEXT_WORDS, 1, 1))
        return cls(
            *(
                param.astype(np.float32)
                for param in (
                    np.zeros((num_words, embedding_dim)),
                    context_vectors,
                    positions,
                )
            )
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_flat(self, values: np.ndarray) -> Weights:
        """Copy a flat array into new weights with the same shapes as these."""
        flat_params = np.split(
            values.astype(np.float32), np.cumsum([param.size for param in self[:-1]])
        )
        return Weights(*(new.reshape(old.shape) for new, old in zip(flat_params, self)))

    def predictions(self, contexts: np.ndarray) -> np.ndarray:
        projected = self.contexts @ self.positions
        return projected[0].take(contexts[0], axis=0) + projected[1].take(
            contexts[1], axis=0
        )

    def affinities(self, examples: Examples) -> np.ndarray:
        """Compute the context score added to each token's log unigram probability before normalisation."""
        scores = np.empty(len(examples.targets), self.words.dtype)
        for start in range(0, len(scores), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            target_vectors = self.words.take(examples.targets[batch], axis=0)
            scores[batch] = np.einsum(
                "ij,ij->i",
                self.predictions(examples.contexts[:, batch]),
                target_vectors,
            )
        return scores


class Normalisers:
    """Log-sum-exp of the scores over the vocabulary, for a slice of near context rows paired with any far row.

    The near word directly precedes the target, and the far word precedes the near one. exp(score) factorises into one
    term per context word, so a matrix product sums over the vocabulary for many pairs at once and avoids a softmax
    per token. The sums for each far row are computed lazily and cached.
    """

    def __init__(self, weights: Weights, unigram: np.ndarray, near_rows: slice):
        near_vectors, self._far = weights.contexts @ weights.positions
        self._words = weights.words
        self._near_factors = np.exp(self._words @ near_vectors[near_rows].T) * unigram[
            :, None
        ].astype(np.float32)
        self._sums = np.zeros((len(self._far), self._near_factors.shape[1]), np.float32)
        self._is_known = np.zeros(len(self._far), bool)

    def of(self, near_offsets: np.ndarray, far_rows: np.ndarray) -> np.ndarray:
        """Return the log normaliser for each (offset into the near rows, far row) pair."""
        uncached_rows = np.unique(far_rows[~self._is_known[far_rows]])
        for start in range(0, len(uncached_rows), _CONTEXTS_PER_PRODUCT):
            rows = uncached_rows[start : start + _CONTEXTS_PER_PRODUCT]
            self._sums[rows] = self._summed(self._far[rows])
        self._is_known[uncached_rows] = True
        return np.log(self._sums[far_rows, near_offsets])

    def _summed(self, far_vectors: np.ndarray) -> np.ndarray:
        chunks = (
            slice(start, start + _WORDS_PER_PRODUCT)
            for start in range(0, len(self._words), _WORDS_PER_PRODUCT)
        )
        return sum(
            np.exp(far_vectors @ self._words[chunk].T) @ self._near_factors[chunk]
            for chunk in chunks
        )


class Trainer:
    """Optimises the NCE objective with AdaGrad, sampling noise words from the unigram distribution."""

    def __init__(
        self,
        initial_weights: Weights,
        unigram: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ):
        self.weights = initial_weights.with_flat(initial_weights.flat())
        self._squares = [
            np.full_like(param, _ADAGRAD_DAMPING) for param in initial_weights
        ]
        self._noise_bounds = np.cumsum(unigram)[:-1]
        self._learning_rate = learning_rate
        self._random = rng

    def learn(self, examples: Examples) -> None:
        """Train for one epoch over the examples, in random order."""
        order = self._random.permutation(len(examples.targets))
        for start in range(0, len(order), _BATCH_TOKENS):
            batch = order[start : start + _BATCH_TOKENS]
            num_groups = -(-len(batch) // _TOKENS_SHARING_NOISE)
            batch = np.resize(batch, num_groups * _TOKENS_SHARING_NOISE)
            noise = np.searchsorted(
                self._noise_bounds, self._random.random((num_groups, _NOISE_WORDS))
            )
            grads = nce_gradient(
                self.weights,
                Examples(examples.targets[batch], examples.contexts[:, batch]),
                noise,
            )
            for param, squared_grad_sum, grad in zip(
                self.weights, self._squares, grads
            ):
                squared_grad_sum += grad * grad
                param += self._learning_rate * grad / np.sqrt(squared_grad_sum)


def nce_gradient(weights: Weights, examples: Examples, noise: np.ndarray) -> Weights:
    """Compute the NCE log-likelihood gradient. Each equal-sized group of consecutive tokens shares one noise row."""
    (num_groups, num_noise_words), embedding_dim = noise.shape, weights.words.shape[1]
    predicted = weights.predictions(examples.contexts)
    grouped = predicted.reshape(num_groups, -1, embedding_dim)
    target_vectors = weights.words.take(examples.targets, axis=0)
    noise_vectors = weights.words.take(noise, axis=0)

    def data_posterior(score: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((score - np.float32(np.log(num_noise_words))) / 2)

    target_grad = (
        1 - data_posterior(np.einsum("ij,ij->i", predicted, target_vectors))[:, None]
    )
    noise_grad = -data_posterior(grouped @ noise_vectors.transpose(0, 2, 1))
    prediction_grad = target_grad * target_vectors + (
        noise_grad @ noise_vectors
    ).reshape(-1, embedding_dim)
    word_grad = _sum_rows(
        np.append(examples.targets, noise),
        np.vstack(
            [
                target_grad * predicted,
                (noise_grad.transpose(0, 2, 1) @ grouped).reshape(-1, embedding_dim),
            ]
        ),
        len(weights.words),
    )
    projection_grad = np.stack(
        [
            _sum_rows(rows, prediction_grad, len(weights.contexts))
            for rows in examples.contexts
        ]
    )
    context_grad = (projection_grad @ weights.positions.transpose(0, 2, 1)).sum(axis=0)
    return Weights(word_grad, context_grad, weights.contexts.T @ projection_grad)


def _sum_rows(row_indices: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    return np.stack(
        [np.bincount(row_indices, column, num_rows) for column in values.T],
        dtype=np.float32,
    ).T
