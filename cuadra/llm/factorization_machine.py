"""A second-order factorisation machine (Rendle, 2010) for binary classification of sparse rows."""

from dataclasses import dataclass

import numpy as np

from cuadra.llm.batches import gather_ranges

BATCH_ROWS = 128
LEARNING_RATE = 0.1
FACTOR_LEARNING_RATE = 0.02
L2_PENALTY = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in CSR layout: concatenated feature indices and values, plus row offsets. No row may be empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        positions, bounds = gather_ranges(self.bounds, row_indices)
        return SparseRows(self.features[positions], self.values[positions], bounds)

    def dot(self, table: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector in `table` with each sparse row, one output row per vector."""
        return np.array(
            [
                np.add.reduceat(
                    vector.take(self.features) * self.values, self.bounds[:-1]
                )
                for vector in table
            ]
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A `bias`, per-feature `weights`, and latent `factors` whose column dot products weight each feature pair."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return each row's log odds, in time linear in its number of features.

        For each factor, the sum over all feature pairs equals (square of the sum - sum of the squares) / 2.
        """
        squared_rows = SparseRows(rows.features, rows.values**2, rows.bounds)
        square_of_sum = (rows.dot(self.factors) ** 2).sum(axis=0)
        sum_of_squares = squared_rows.dot(
            (self.factors**2).sum(axis=0, keepdims=True)
        )[0]
        return (
            self.bias
            + rows.dot(self.weights[None])[0]
            + (square_of_sum - sum_of_squares) / 2
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return each row's probability of class 1."""
        return (1 + np.tanh(self.logits(rows) / 2)) / 2


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, features: int, rank: int, steps: int
) -> FactorizationMachine:
    """Minimise L2-regularised log loss with AdaGrad on seeded mini-batches. With no rows, the model predicts 0.5."""
    rng = np.random.default_rng(0)
    init_std = 0.01 if len(labels) else 0
    model = FactorizationMachine(
        np.zeros(1), np.zeros(features), rng.normal(0, init_std, (rank, features))
    )
    parameters = (model.bias, model.weights, model.factors)
    # A non-zero initial accumulator stops rarely seen features from taking full-size steps.
    accumulators = [np.full_like(parameter, 1e-4) for parameter in parameters]
    for _ in range(steps if len(labels) else 0):
        batch_indices = rng.choice(
            len(labels), min(BATCH_ROWS, len(labels)), replace=False
        )
        gradients = _compute_gradients(
            model, rows.take(batch_indices), labels[batch_indices]
        )
        learning_rates = (LEARNING_RATE, LEARNING_RATE, FACTOR_LEARNING_RATE)
        for parameter, gradient, accumulator, learning_rate in zip(
            parameters, gradients, accumulators, learning_rates
        ):
            accumulator += gradient**2
            parameter -= learning_rate * gradient / np.sqrt(accumulator)
    return model


def _compute_gradients(
    model: FactorizationMachine, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    errors = (model.probabilities(rows) - labels) / len(labels)
    sizes = np.diff(rows.bounds)
    weighted_errors = np.repeat(errors, sizes) * rows.values

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows.features, values, len(model.weights))

    all_pairs_gradient = np.array(
        [
            sum_by_feature(weighted_errors * np.repeat(sums, sizes))
            for sums in rows.dot(model.factors)
        ]
    )
    factor_gradient = all_pairs_gradient - model.factors * sum_by_feature(
        weighted_errors * rows.values
    )
    return (
        errors.sum(),
        sum_by_feature(weighted_errors) + L2_PENALTY * model.weights,
        factor_gradient + L2_PENALTY * model.factors,
    )
