"""A factorization machine (Rendle, 2010) for binary classification of sparse rows."""

from dataclasses import dataclass

import numpy as np

from tripmill.llm.arrays import Ragged, offsets_to_row_indices

_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_DAMPING = 0.02
# Weight decay for bias, weights and factors. Factors are regularized most: interaction terms grow
# fastest on out-of-distribution rows, and two negative signals could combine into a positive one.
_DECAYS = (0.0, 1e-4, 1e-2)


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values for each row of a sparse matrix. Rows must be non-empty."""

    features: Ragged
    values: Ragged

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at `indices`, in that order."""
        return SparseRows(self.features.take(indices), self.values.take(indices))

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row. The last axis spans the concatenated features of all rows."""
        return np.add.reduceat(terms, self.features.offsets[:-1], axis=-1)


@dataclass
class FactorizationMachine:
    """A linear model plus pairwise feature interactions weighted by dot products of `factors`."""

    bias: np.ndarray
    weights: np.ndarray
    # Shape: (rank, n_features).
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int,
    ) -> "FactorizationMachine":
        """Minimize log loss with AdaGrad. With no training rows, the model always predicts 0.5."""
        rng = np.random.default_rng(0)
        init_std = 0.01 if len(labels) else 0.0
        model = cls(
            np.zeros(1),
            np.zeros(n_features),
            rng.normal(0, init_std, (rank, n_features)),
        )
        params = model.bias, model.weights, model.factors
        accumulators = [np.zeros_like(param) for param in params]
        for _ in range(steps if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            grads = model.gradients(rows.take(batch_indices), labels[batch_indices])
            for values, grad, accumulator, decay in zip(
                params, grads, accumulators, _DECAYS
            ):
                grad += decay * values
                accumulator += grad**2
                values -= _LEARNING_RATE * grad / (np.sqrt(accumulator) + _DAMPING)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        probs, terms, sums = self._forward(rows)
        errors = (probs - labels) / len(labels)
        row = offsets_to_row_indices(rows.features.offsets)
        grads = errors[row] * rows.values.values

        def sum_by_feature(contributions: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features.values, contributions, len(self.weights))

        d_factors = [
            sum_by_feature(grads * (total[row] - term))
            for total, term in zip(sums, terms)
        ]
        return [errors.sum(keepdims=True), sum_by_feature(grads), np.array(d_factors)]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, the factor terms and their row sums.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2.
        """
        features = rows.features.values
        values = rows.values.values
        terms = self.factors.take(features, axis=1)
        terms *= values
        sums = rows.row_sums(terms)
        pairwise = (
            (sums**2).sum(axis=0) - rows.row_sums(np.einsum("ij,ij->j", terms, terms))
        ) / 2
        logits = self.bias + rows.row_sums(self.weights[features] * values) + pairwise
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
