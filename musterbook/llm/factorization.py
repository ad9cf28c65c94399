"""Second-order factorization machine (Rendle, ICDM 2010) for binary classification on sparse rows.

Each feature has a linear weight and a latent factor vector. Pairwise interactions are dot products of those vectors.
The interaction term is computed from the square of each row's factor sum, which avoids enumerating feature pairs.
"""

from typing import NamedTuple

import numpy as np

STEP, FACTOR_STEP = 2.0, 0.3
LASSO, FACTOR_LASSO, RIDGE = 0.2, 4.0, 0.02
DROPOUT = 0.3
INIT_SCALE = 0.05
BATCH_SIZE = 1024


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


class SparseRows(NamedTuple):
    """Sparse matrix with ``size`` rows in COO format (``rows``, ``columns``, ``values``), sorted by row."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def between(self, start: int, end: int) -> "SparseRows":
        entries = slice(*self.rows.searchsorted([start, end]))
        size = min(end, self.size) - start
        return SparseRows(
            size,
            self.rows[entries] - start,
            self.columns[entries],
            self.values[entries],
        )

    def only(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.size, self.rows[mask], self.columns[mask], self.values[mask]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entry_values, self.size)


class FactorizationMachine(NamedTuple):
    """Model parameters: a ``bias``, per-feature ``weights``, and latent ``factors`` with one column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, x: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        factor_sums = [x.sums(factor[x.columns] * x.values) for factor in self.factors]
        self_interactions = (self.factors**2).sum(axis=0)[x.columns] * x.values**2
        unary_terms = x.sums(self.weights[x.columns] * x.values - self_interactions / 2)
        return (
            self.bias + unary_terms + sum(total**2 for total in factor_sums) / 2,
            factor_sums,
        )

    def probabilities(self, x: SparseRows) -> np.ndarray:
        return sigmoid(self._forward(x)[0])

    def gradients(
        self, x: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the summed log loss with respect to the bias, weights and factors."""
        logits, factor_sums = self._forward(x)
        errors = sigmoid(logits) - labels
        entry_grads = errors[x.rows] * x.values

        def sum_by_feature(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(x.columns, entry_values, len(self.weights))

        pair_grads = np.reshape(
            [sum_by_feature(entry_grads * total[x.rows]) for total in factor_sums],
            self.factors.shape,
        )
        return (
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads),
            pair_grads - self.factors * sum_by_feature(entry_grads * x.values),
        )


def fit_factorization_machine(
    x: SparseRows,
    labels: np.ndarray,
    confidence: np.ndarray,
    rank: int,
    steps: int = 600,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimize log loss on pre-shuffled rows using proximal AdaGrad, with dropout and elastic net regularization.

    Each feature's penalties scale inversely with its ``confidence`` (0 to 1). They drive most parameters to exactly
    zero, so long rows do not accumulate many weak effects. Dropout makes informative features predictive on their own.
    """
    rng = np.random.default_rng(seed)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    factors = rng.normal(0, INIT_SCALE, (rank, len(confidence)))
    model = FactorizationMachine(
        np.log([prior / (1 - prior)]), np.zeros(len(confidence)), factors
    )
    accumulators = [np.ones_like(parameter) for parameter in model]
    batch_starts = range(0, x.size, BATCH_SIZE)
    for step in range(steps if len(confidence) else 0):
        start = batch_starts[step % len(batch_starts)]
        batch = x.between(start, start + BATCH_SIZE)
        batch = batch.only(rng.random(len(batch.rows)) >= DROPOUT)
        gradients = model.gradients(batch, labels[start : start + BATCH_SIZE])
        lasso = LASSO * batch.size / x.size / confidence
        ridge = RIDGE * batch.size / x.size / confidence**2
        # Ramp up the L1 penalty on factors gradually, since interaction gradients vanish once factors reach zero.
        hyperparams = (
            (STEP, 0, 0),
            (STEP * confidence, lasso, ridge),
            (FACTOR_STEP, FACTOR_LASSO * lasso * step / steps, ridge),
        )
        for parameter, gradient, accumulator, (step_size, l1, l2) in zip(
            model, gradients, accumulators, hyperparams
        ):
            accumulator += gradient**2
            learning_rate = step_size / np.sqrt(accumulator)
            updated = parameter - learning_rate * gradient
            parameter[:] = (
                np.sign(updated)
                * np.maximum(np.abs(updated) - learning_rate * l1, 0)
                / (1 + learning_rate * l2)
            )
    return model
