"""Impute missing numeric values with the column median and clip outliers to the IQR fences."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.literals import number, quoted
from skyledger.functions.values import finite_sql
from skyledger.operators.columns import with_finite_values
from skyledger.operators.order_statistics import OrderStatistics
from skyledger.operators.quantiles import (
    QUARTILE_PROBABILITIES,
    Quartiles,
    interpolate,
    get_interpolation_ranks,
)


@dataclass(frozen=True)
class CleaningRule:
    """Imputation and clipping parameters for one column. Each step is skipped if its parameters are None."""

    fill_value: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    def filled_sql(self, column: str) -> str:
        """Build SQL that replaces nulls, NaN and infinities with the fill value."""
        return f"coalesce({finite_sql(quoted(column))}, {number(self.fill_value)})"

    def repaired_sql(self, column: str) -> str:
        """Build SQL that imputes missing values and then clips outliers."""
        imputed_sql = self.filled_sql(column)
        if self.lower_fence is None:
            return imputed_sql
        return f"least(greatest({imputed_sql}, {number(self.lower_fence)}), {number(self.upper_fence)})"


def fit_cleaning_rules(
    df: DataFrame, columns: Sequence[str], clipped: Collection[str] = ()
) -> dict[str, CleaningRule]:
    """Compute each column's exact median and, for the ``clipped`` columns, the IQR fences after imputation.

    Imputation only inserts copies of the median in the middle of the sorted values. The quartiles after
    imputation therefore map to known ranks in the original data and are computed in the same scans.
    """
    if not columns:
        return {}
    statistics = OrderStatistics.scan(with_finite_values(df, columns), columns)
    mappers = {
        name: _ImputedRankMapper(
            statistics.count(name), statistics.num_rows, name in clipped
        )
        for name in columns
    }
    values = statistics.values_at(
        {name: mapper.needed_ranks() for name, mapper in mappers.items()}
    )
    return {name: mapper.repair(values[name]) for name, mapper in mappers.items()}


def apply_cleaning_rules(df: DataFrame, rules: Mapping[str, CleaningRule]) -> DataFrame:
    """Replace each column in ``rules`` with its cleaned values, as doubles."""
    return df.withColumns(
        {name: F.expr(rule.repaired_sql(name)) for name, rule in rules.items()}
    )


@dataclass(frozen=True)
class _ImputedRankMapper:
    """Maps ranks among a column's ``total`` values after imputation to ranks among its ``present`` original values."""

    present: int
    total: int
    is_clipped: bool

    def needed_ranks(self) -> set[int]:
        ranks = get_interpolation_ranks(self.present, [0.5])
        if self.is_clipped and self.present:
            ranks |= set(
                map(
                    self._rank_before_filling,
                    get_interpolation_ranks(self.total, QUARTILE_PROBABILITIES),
                )
            ) - {None}
        return ranks

    def repair(self, values: Mapping[int, float]) -> CleaningRule:
        median = interpolate(values.get, self.present, 0.5)
        if median is None or not self.is_clipped:
            return CleaningRule(median)

        def get_imputed_value(rank: int) -> float:
            original_rank = self._rank_before_filling(rank)
            return median if original_rank is None else values[original_rank]

        quartiles = Quartiles(
            *(
                interpolate(get_imputed_value, self.total, p)
                for p in QUARTILE_PROBABILITIES
            )
        )
        return CleaningRule(median, quartiles.lower_fence, quartiles.upper_fence)

    def _rank_before_filling(self, rank: int) -> int | None:
        """Return the rank before imputation, or None if ``rank`` holds an imputed median."""
        midpoint = self.present // 2
        num_missing = self.total - self.present
        if rank < midpoint:
            return rank
        return None if rank < midpoint + num_missing else rank - num_missing
