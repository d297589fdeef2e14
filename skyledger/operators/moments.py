"""Column means and centred cross products: the sufficient statistics for correlation and least squares."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame

from skyledger.concurrency import run_concurrently
from skyledger.functions.literals import number, quoted

# A ratio of centred to raw sum of squares below this threshold indicates catastrophic cancellation.
_MIN_CENTRED_VARIANCE_RATIO = 1e-4

# Spark skips whole-stage codegen for aggregates with over 100 fields, which is several times slower than two scans.
_AGGREGATES_PER_SCAN = 80


@dataclass(frozen=True)
class CoMoments:
    """Row count, means and centred cross products of a set of columns.

    ``products[i, j]`` is the sum of (x_i - mean_i) * (x_j - mean_j). It is exactly 0 for a constant column.
    """

    columns: tuple[str, ...]
    num_rows: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def scan(cls, df: DataFrame, columns: Sequence[str]) -> CoMoments:
        """Compute co-moments over the rows that have a finite value in every column.

        One pass is enough unless a column's standard deviation is tiny relative to its mean. In that case
        a second pass recomputes the sums centred on the means.
        """
        moments, is_accurate = cls._around(df, columns, np.zeros(len(columns)))
        return moments if is_accurate else cls._around(df, columns, moments.means)[0]

    def positions(self, names: Sequence[str]) -> list[int]:
        """Return the indices of the named columns in ``means`` and ``products``."""
        return [self.columns.index(name) for name in names]

    def correlation(self, col1: str, col2: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant or there are no rows."""
        i, j = self.positions([col1, col2])
        denominator = np.sqrt(self.products[i, i]) * np.sqrt(self.products[j, j])
        return (
            float(np.clip(self.products[i, j] / denominator, -1, 1))
            if denominator > 0
            else None
        )

    @classmethod
    def _around(
        cls, df: DataFrame, columns: Sequence[str], origin: np.ndarray
    ) -> tuple[CoMoments, bool]:
        """Compute co-moments from values shifted by ``origin``.

        Also return whether ``origin`` was close enough to the means for the result to be accurate.
        """
        num_cols = len(columns)
        upper_indices = np.triu_indices(len(columns))
        [count], has_variance, sums, product_sums = _aggregate_in_batches(
            _shift_by_origin(df, columns, origin),
            ["count(x0)"],
            [f"min(x{i}) < max(x{i})" for i in range(num_cols)],
            [f"sum(x{i})" for i in range(num_cols)],
            [f"sum(x{i} * x{j})" for i, j in zip(*upper_indices)],
        )
        raw_products = np.zeros((num_cols, num_cols))
        if count == 0:
            return cls(tuple(columns), 0, np.full(num_cols, np.nan), raw_products), True
        raw_products[upper_indices] = raw_products.T[upper_indices] = product_sums
        products = np.where(
            np.outer(has_variance, has_variance),
            raw_products - np.outer(sums, sums) / count,
            0.0,
        )
        is_imprecise = np.diag(products) < _MIN_CENTRED_VARIANCE_RATIO * np.diag(
            raw_products
        )
        return cls(
            tuple(columns), count, origin + np.array(sums) / count, products
        ), not np.any(is_imprecise & has_variance)


def _shift_by_origin(
    df: DataFrame, columns: Sequence[str], origin: np.ndarray
) -> DataFrame:
    """Subtract ``origin`` from the columns, aliased x0, x1, etc. Rows with any non-finite value become all null.

    Aggregates skip these rows. A filter would also work, but Spark would recompute each column to apply it.
    """
    shifted_df = df.selectExpr(
        *(
            f"{quoted(name)} - {number(origin[i])} AS x{i}"
            for i, name in enumerate(columns)
        )
    )
    zero_if_finite = " + ".join(f"0D * {name}" for name in shifted_df.columns)
    flagged_df = shifted_df.selectExpr("*", f"nanvl({zero_if_finite}, NULL) AS zero")
    return flagged_df.selectExpr(
        *(f"{name} + zero AS {name}" for name in shifted_df.columns)
    )


def _aggregate_in_batches(df: DataFrame, *expr_groups: Sequence[str]) -> list[list]:
    """Evaluate aggregate expressions in concurrent batches and return one list of results per expression group."""
    exprs = list(chain(*expr_groups))
    batches = [
        exprs[start : start + _AGGREGATES_PER_SCAN]
        for start in range(0, len(exprs), _AGGREGATES_PER_SCAN)
    ]
    scans = [df.selectExpr(f"struct({', '.join(batch)})").first for batch in batches]
    values = chain.from_iterable(
        row[0] for row in run_concurrently(df.sparkSession, *scans)
    )
    return [list(islice(values, len(group))) for group in expr_groups]
