"""A second-order factorization machine (Rendle, ICDM 2010) for binary classification.

Each feature has a linear weight and a short vector of latent factors. Each pair of co-occurring features contributes
the dot product of their factors. The sum over all pairs equals half of (square of the sum minus sum of the squares).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

BATCH_ROWS = 256
# Learning rates and base L1 penalties; the penalties are divided by the square root of the number of training rows.
WEIGHT_STEP = 0.1
FACTOR_STEP = 0.01
BIAS_STEP = 2.0
WEIGHT_PENALTY, FACTOR_PENALTY = 0.003, 0.006


@dataclass
class SparseRowMatrix:
    """A CSR-style sparse matrix: row ``lengths``, plus the ``columns`` and ``values`` of entries in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __pow__(self, power: int) -> SparseRowMatrix:
        return replace(self, values=self.values**power)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        row_slices = (
            slice(*bounds) for bounds in pairwise([0, *self.lengths.cumsum().tolist()])
        )
        return np.array(
            [
                self.values[row] @ dense.take(self.columns[row], axis=0)
                for row in row_slices
            ]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights.repeat(self.lengths)
        ).astype(self.values.dtype)

    def narrowed(self, width: int) -> tuple[np.ndarray, SparseRowMatrix]:
        """Return the indices of the non-empty columns and the matrix restricted to those columns."""
        is_active = np.zeros(width, bool)
        is_active[self.columns] = True
        active_columns = np.flatnonzero(is_active)
        index_map = np.empty(width, np.intp)
        index_map[active_columns] = np.arange(len(active_columns))
        return active_columns, replace(self, columns=index_map.take(self.columns))


@dataclass
class FactorizationMachine:
    bias: float
    parameters: np.ndarray
    """One row per feature: its weight, then its factors."""

    def probabilities(self, features: np.ndarray | SparseRowMatrix) -> np.ndarray:
        return self._forward(features)[0]

    def _forward(
        self, features: np.ndarray | SparseRowMatrix
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | SparseRowMatrix]:
        sums = features @ self.parameters
        squared_features = features**2
        factors = self.parameters[:, 1:]
        interactions = (sums[:, 1:] ** 2).sum(axis=1) - squared_features @ np.einsum(
            "ij,ij->i", factors, factors
        )
        logits = self.bias + sums[:, 0] + interactions / 2
        return np.exp(-np.logaddexp(0, -logits)), sums, squared_features

    @classmethod
    def fit(
        cls,
        get_features: Callable[[np.ndarray], SparseRowMatrix],
        labels: np.ndarray,
        width: int,
        rank: int,
        num_steps: int,
    ) -> FactorizationMachine:
        """Minimise logistic loss with proximal Adam. ``get_features`` maps row indices to their ``width`` features.

        Updates are sparse: each step updates only the features in its mini-batch, and lazily applies the L1 penalty
        for the steps they skipped.
        """
        rng = np.random.default_rng(0)
        initial_params = np.c_[
            np.zeros(width), rng.normal(0, 0.01, (width, rank))
        ].astype(np.float32)
        model = cls(float(np.log(labels.mean() / (1 - labels.mean()))), initial_params)
        step_sizes = np.float32([WEIGHT_STEP] + [FACTOR_STEP] * rank)
        first_moments = np.zeros_like(initial_params)
        second_moments = np.zeros_like(initial_params)
        last_step = np.zeros((width, 1), np.float32)
        for step in range(1, num_steps + 1):
            batch_indices = rng.integers(len(labels), size=min(BATCH_ROWS, len(labels)))
            active_columns, features = get_features(batch_indices).narrowed(width)
            parameters, first_moment, second_moment = (
                state.take(active_columns, 0)
                for state in (model.parameters, first_moments, second_moments)
            )
            bias_gradient, gradient = cls(model.bias, parameters)._gradients(
                features, labels[batch_indices]
            )
            elapsed_steps, last_step[active_columns] = (
                step - last_step[active_columns],
                step,
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment = 0.99**elapsed_steps * second_moment + 0.01 * gradient**2
            first_moments[active_columns], second_moments[active_columns] = (
                first_moment,
                second_moment,
            )
            lr_scale = 1 - step / (num_steps + 1)
            learning_rates = (
                lr_scale
                * step_sizes
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-5)
            )
            # Delay the factor penalty: small factors have small gradients, so applying it early would pin them at zero.
            penalties = (
                np.float32(
                    [WEIGHT_PENALTY] + [FACTOR_PENALTY * (lr_scale < 0.75)] * rank
                )
                / len(labels) ** 0.5
            )
            updated = parameters - learning_rates * first_moment
            model.parameters[active_columns] = np.copysign(
                np.maximum(
                    np.abs(updated) - learning_rates * penalties * elapsed_steps, 0
                ),
                updated,
            )
            model.bias -= lr_scale * BIAS_STEP * bias_gradient
        return model

    def _gradients(
        self, features: SparseRowMatrix, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        probabilities, sums, squared_features = self._forward(features)
        errors = ((probabilities - labels) / len(labels)).astype(features.values.dtype)
        sums[:, 0] = 1
        gradient = np.column_stack(
            [features.column_sums(column * errors) for column in sums.T]
        )
        gradient[:, 1:] -= (
            self.parameters[:, 1:] * squared_features.column_sums(errors)[:, None]
        )
        return float(errors.sum()), gradient
