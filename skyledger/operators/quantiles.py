"""Quartiles and IQR outlier fences. NaN and infinities are treated as missing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.literals import quoted
from skyledger.operators.columns import with_finite_values
from skyledger.operators.order_statistics import OrderStatistics

QUARTILE_PROBABILITIES = (0.25, 0.5, 0.75)

# Outlier fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Quartiles:
    """The quartiles of one column. All fields are None if the column has no values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower_fence(self) -> float | None:
        return None if self.q1 is None else self.q1 - IQR_MULTIPLIER * self.iqr

    @property
    def upper_fence(self) -> float | None:
        return None if self.q1 is None else self.q3 + IQR_MULTIPLIER * self.iqr


def get_interpolation_ranks(count: int, probabilities: Iterable[float]) -> set[int]:
    """Return the 0-based ranks that :func:`interpolate` needs for the given quantiles of ``count`` values."""
    positions = [(count - 1) * p for p in probabilities] if count else []
    return {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }


def interpolate(
    value_at: Callable[[int], float], count: int, share: float
) -> float | None:
    """Compute a quantile by linear interpolation between the two ranks around ``(count - 1) * share``."""
    if not count:
        return None
    position = (count - 1) * share
    lower = value_at(math.floor(position))
    upper = value_at(math.ceil(position))
    return lower + (upper - lower) * (position % 1)


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute the exact, linearly interpolated quartiles of each column, sharing scans across columns."""
    statistics = OrderStatistics.scan(with_finite_values(df, columns), columns)
    counts = {name: statistics.count(name) for name in columns}
    values = statistics.values_at(
        {
            name: get_interpolation_ranks(counts[name], QUARTILE_PROBABILITIES)
            for name in columns
        }
    )
    return {
        name: Quartiles(
            *(
                interpolate(values[name].get, counts[name], p)
                for p in QUARTILE_PROBABILITIES
            )
        )
        for name in columns
    }


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> dict[str, Quartiles]:
    """Approximate the quartiles of each column to within a relative rank error of ``rank_error``.

    Runs a coarser version of the exact search and stops early. For ungrouped columns, bucket counts are several
    times cheaper than Spark's quantile sketches and are merged in parallel.
    """
    statistics = OrderStatistics.scan(with_finite_values(df, columns), columns)
    counts = {name: statistics.count(name) for name in columns}
    ranks = {
        name: [round((n - 1) * p) for p in QUARTILE_PROBABILITIES if n]
        for name, n in counts.items()
    }
    values = statistics.values_at(ranks, rank_error)
    return {
        name: Quartiles(*sorted(map(values[name].get, ranks[name]))) for name in columns
    }


def sketched_quartiles_sql(column: str, rank_error: float) -> str:
    """Build a SQL aggregate for a group's array of three quartiles, within a relative rank error of ``rank_error``.

    Merging sketches adds error, so the accuracy parameter is four times the nominal value.
    """
    return f"approx_percentile({quoted(column)}, array{QUARTILE_PROBABILITIES}, {math.ceil(4 / rank_error)})"
