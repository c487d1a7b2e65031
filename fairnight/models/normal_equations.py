"""Solve the normal equations of a ridge model with a few numeric features and any number of one-hot indicators."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

# Maximum residual of each equation, relative to the magnitude of its terms. This is roughly the floating-point
# rounding error already present in the sums.
TOLERANCE = 1e-13
_REFINEMENTS = 8
_GAIN_PER_REFINEMENT = 1e-9


@dataclass(frozen=True)
class NormalEquations:
    """A symmetric matrix with the penalty ``alpha`` added to every diagonal entry but the first (the intercept).

    ``dense`` holds the leading columns in full. The remaining block of indicator cross-products is in sparse COO
    format: ``counts`` at ``rows`` and ``columns``, indexed from the first indicator, with duplicate entries summed.
    Entries that do not fit in memory are represented by ``elsewhere``, which computes their matrix-vector product
    with the indicator weights. None of those entries is on the diagonal.
    """

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    alpha: float
    elsewhere: Callable[[np.ndarray], np.ndarray] = np.zeros_like

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve by conjugate gradients, with iterative refinement until the recomputed residual is within tolerance."""
        magnitudes = replace(self, dense=np.abs(self.dense))._times(np.ones_like(rhs))
        solution = self._conjugate_gradients(rhs)
        residual = rhs - self._times(solution)
        for _ in range(_REFINEMENTS):
            solution += self._conjugate_gradients(residual)
            residual = rhs - self._times(solution)
            if (
                np.abs(residual)
                <= TOLERANCE * (magnitudes * np.abs(solution).max() + np.abs(rhs))
            ).all():
                return solution
        raise ArithmeticError(
            "The ridge equations could not be solved; check the predictors for infinite values"
        )

    def _times(self, vector: np.ndarray) -> np.ndarray:
        width = self.dense.shape[1]
        product = self.dense @ vector[:width]
        product[:width] += vector[width:] @ self.dense[width:]
        product[width:] += np.bincount(
            self.rows, self.counts * vector[width:][self.columns], len(vector) - width
        )
        product[width:] += self.elsewhere(vector[width:])
        product[1:] += self.alpha * vector[1:]
        return product

    def _conjugate_gradients(self, residual: np.ndarray) -> np.ndarray:
        """Run conjugate gradients, preconditioned by inverting the leading dense block and the remaining diagonal."""
        size, width = self.dense.shape
        block_inverse = np.linalg.inv(
            self.dense[:width] + np.diag([0, *[self.alpha] * (width - 1)])
        )
        diagonal = (
            np.bincount(
                self.rows, self.counts * (self.rows == self.columns), size - width
            )
            + self.alpha
        )

        def precondition(vector: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [block_inverse @ vector[:width], vector[width:] / diagonal]
            )

        solution = np.zeros(size)
        direction = precondition(residual)
        error = initial_error = residual @ direction
        for _ in range(2 * size):
            if not error > initial_error * _GAIN_PER_REFINEMENT**2:
                break
            matvec = self._times(direction)
            step_size = error / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            preconditioned = precondition(residual)
            previous_error = error
            error = residual @ preconditioned
            direction = preconditioned + error / previous_error * direction
        return solution
