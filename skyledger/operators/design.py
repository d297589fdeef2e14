"""Design and information matrix operations for numeric and categorical predictors, without one-hot encoding.

Each row has one level per class (categorical variable), so design matrix sums can be aggregated by level index. Levels
of a class are mutually exclusive, so their block of the information matrix is diagonal. The highest-cardinality class
is stored as a diagonal and eliminated before solving. Time and memory are therefore linear in its number of levels,
and quadratic only in the remaining terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.functions.matrices import invert_symmetric

_MIN_RESIDUAL_FRACTION = 1e-13


@dataclass(frozen=True)
class DesignSpec:
    """Design matrix layout: the intercept, the ``numeric`` columns, and each class's levels except the first.

    Predictor arrays hold the numeric columns followed by one level index per class.
    """

    numeric: int
    class_sizes: tuple[int, ...] = ()

    @cached_property
    def starts(self) -> np.ndarray:
        """The index of each class's first term, followed by the total number of terms."""
        return np.cumsum(
            [1 + self.numeric, *(max(size - 1, 0) for size in self.class_sizes)]
        )

    @cached_property
    def largest_class(self) -> int | None:
        return max(
            range(len(self.class_sizes)), key=self.class_sizes.__getitem__, default=None
        )

    @cached_property
    def is_diagonal(self) -> np.ndarray:
        """Boolean mask of the terms that belong to the highest-cardinality class."""
        return (
            np.searchsorted(self.starts, np.arange(self.starts[-1]), side="right") - 1
            == self.largest_class
        )

    def combine(self, predictors: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Compute the linear predictor for each row."""
        slopes, *effects = np.split(coefficients, self.starts[:-1])
        total = slopes[0] + predictors[:, : self.numeric] @ slopes[1:]
        return sum(
            (
                np.append(0, effect)[levels]
                for effect, levels in zip(effects, self._levels(predictors))
            ),
            total,
        )

    def sums(self, predictors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of each term."""
        classes = zip(self._levels(predictors), self.class_sizes)
        level_sums = [
            np.bincount(levels, weights, size)[1:] for levels, size in classes
        ]
        return np.concatenate(
            [[weights.sum()], weights @ predictors[:, : self.numeric], *level_sums]
        )

    def cross_sums(self, predictors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted cross-product matrix X'WX, omitting the rows of the highest-cardinality class."""
        values = np.column_stack(
            [np.ones(len(predictors)), predictors[:, : self.numeric]]
        )
        weighted = values.T * weights
        classes = list(zip(self._levels(predictors), self.class_sizes))
        level_sums = [
            np.array([np.bincount(levels, term, size)[1:] for term in weighted])
            for levels, size in classes
        ]
        blocks = [[weighted @ values, *level_sums]]
        for index, (levels, size) in enumerate(classes):
            if index != self.largest_class:
                crosstabs = [
                    np.bincount(levels * n + other, weights, size * n).reshape(size, n)
                    for other, n in classes
                ]
                blocks.append(
                    [level_sums[index].T, *(crosstab[1:, 1:] for crosstab in crosstabs)]
                )
        return np.block(blocks)

    def _levels(self, predictors: np.ndarray) -> np.ndarray:
        return predictors[:, self.numeric :].T.astype(np.int64, order="C")


@dataclass(frozen=True)
class InformationMatrix:
    """A symmetric matrix whose ``is_diagonal`` terms form a diagonal block. The rest are stored as dense ``rows``."""

    is_diagonal: np.ndarray
    diagonal: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, design: DesignSpec, cross_sums: np.ndarray) -> InformationMatrix:
        """Build the matrix from weighted cross products.

        A dummy variable equals its own square, so the diagonal block can be read from the intercept row.
        """
        return cls(design.is_diagonal, cross_sums[0, design.is_diagonal], cross_sums)

    def restricted(
        self, terms: Sequence[int], penalties: np.ndarray | float = 0.0
    ) -> InformationMatrix:
        """Return the submatrix for ``terms``, in the given order, with ridge ``penalties`` added to its diagonal."""
        terms = np.asarray(terms)
        is_diagonal = self.is_diagonal[terms]
        penalties = np.broadcast_to(penalties, terms.shape)
        diagonal = (
            self.diagonal[np.cumsum(self.is_diagonal)[terms[is_diagonal]] - 1]
            + penalties[is_diagonal]
        )
        rows = self.rows[
            np.ix_(np.cumsum(~self.is_diagonal)[terms[~is_diagonal]] - 1, terms)
        ]
        rows[np.arange(len(rows)), ~is_diagonal] += penalties[~is_diagonal]
        return InformationMatrix(is_diagonal, diagonal, rows)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        product = vector[~self.is_diagonal] @ self.rows
        product[self.is_diagonal] += self.diagonal * vector[self.is_diagonal]
        product[~self.is_diagonal] = self.rows @ vector
        return product

    def solve(self, vector: np.ndarray) -> np.ndarray:
        """Solve the linear system with right-hand side ``vector`` using a generalised inverse."""
        reciprocals, reduction, inverse = self._eliminated
        return reciprocals * vector + (inverse @ (reduction @ vector)) @ reduction

    def variances(self) -> np.ndarray:
        """Return the diagonal of the generalised inverse."""
        reciprocals, reduction, inverse = self._eliminated
        return reciprocals + (inverse @ reduction * reduction).sum(axis=0)

    @cached_property
    def _eliminated(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The components of the inverse, diag(reciprocals) + R' S R.

        R is the reduction matrix and S is the inverse of the Schur complement.
        """
        reciprocals = np.zeros(len(self.is_diagonal))
        reciprocals[self.is_diagonal] = 1 / np.where(
            self.diagonal > 0, self.diagonal, np.inf
        )
        reduction = -self.rows * reciprocals
        reduction[:, ~self.is_diagonal] = np.eye(len(self.rows))
        complement = reduction @ self.rows.T
        # Mask terms that are collinear with the eliminated block, as their residual is only rounding error.
        has_residual = np.diag(complement) > _MIN_RESIDUAL_FRACTION * np.diag(
            self.rows[:, ~self.is_diagonal]
        )
        return (
            reciprocals,
            reduction,
            invert_symmetric(complement * np.outer(has_residual, has_residual))[0],
        )
