"""Compute exact order statistics without sorting or collecting the columns.

Spark's exact ``percentile`` merges all distinct values in one task. Here the first scan builds a histogram
of narrow logarithmic buckets, recording each bucket's count, minimum and maximum. A rank is resolved once
it is the first or last in its bucket, or the bucket holds a single distinct value. Each further scan splits
only the buckets that contain an unresolved rank. Two scans are usually enough, and 64-bit values need at
most five; ties shorten the search. Only bucket aggregates are shuffled and collected. Regardless of the row
count, that is about 600 per order of magnitude of a column's range in the first scan, and at most
``FINE_BUCKETS`` per unresolved rank in each later one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.literals import number
from skyledger.operators.columns import stack_columns

# The first scan uses COARSE_BUCKETS per factor of e; later scans split a bucket into FINE_BUCKETS. Two scans can
# therefore distinguish values that differ in their first seven digits, such as amounts in cents up to 100,000.
COARSE_BUCKETS = 256
FINE_BUCKETS = 2**16

# Monotonic in the value: the log of a double exceeds -745, so adding 750 keeps negative and positive values separate.
_SIGNED_LOG = "IF(value = 0, 0D, signum(value) * (ln(abs(double(value))) + 750))"


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values from ``low`` to ``high``, starting at rank ``first_rank``."""

    first_rank: int
    size: int
    low: float
    high: float

    def value_near(self, rank: int, tolerance: int) -> float | None:
        """Return the nearer bucket bound if that value occurs within ``tolerance`` of ``rank``, otherwise None."""
        num_below = rank - self.first_rank
        num_above = self.first_rank + self.size - 1 - rank
        if self.low != self.high and min(num_below, num_above) > tolerance:
            return None
        return self.low if num_below <= num_above else self.high


class _Histogram:
    """Contiguous buckets of one column in ascending order."""

    def __init__(self, totals: pa.Table, first_rank: int) -> None:
        self._totals = totals.select(["size", "low", "high"]).drop_null().sort_by("low")
        sizes = self._totals["size"].to_numpy()
        self._first_ranks = first_rank + np.cumsum(sizes) - sizes
        self.size = int(sizes.sum())

    def bucket_of(self, rank: int) -> _Bucket:
        index = int(np.searchsorted(self._first_ranks, rank, side="right")) - 1
        return _Bucket(
            int(self._first_ranks[index]), **self._totals.slice(index, 1).to_pylist()[0]
        )


@dataclass(frozen=True)
class OrderStatistics:
    """The result of the first scan: the row count and a coarse histogram of each column."""

    df: DataFrame
    num_rows: int
    _histograms: Mapping[str, _Histogram]

    @classmethod
    def scan(cls, df: DataFrame, columns: Sequence[str]) -> OrderStatistics:
        """Build coarse histograms of columns that are all finite doubles or all bigints. Nulls are not ranked."""
        bucket_expr = f"bigint({_SIGNED_LOG} * {COARSE_BUCKETS}) AS bucket"
        totals = _collect_bucket_totals(
            stack_columns(df, columns).selectExpr(
                "position AS part", bucket_expr, "value"
            )
        )
        histograms = {
            name: _Histogram(_filter_by_part(totals, part), 0)
            for part, name in enumerate(columns)
        }
        return cls(
            df, int(_filter_by_part(totals, 0)["size"].to_numpy().sum()), histograms
        )

    def count(self, column: str) -> int:
        """Return the number of non-null values in the column."""
        return self._histograms[column].size

    def values_at(
        self, ranks: Mapping[str, Iterable[int]], rank_error: float = 0
    ) -> dict[str, dict[int, float]]:
        """Return the value at each 0-based rank by column, with a relative rank error of at most ``rank_error``."""
        values: dict[str, dict[int, float]] = {column: {} for column in ranks}
        pending = {
            (column, rank): self._histograms[column]
            for column, targets in ranks.items()
            for rank in targets
        }
        num_buckets = (
            min(FINE_BUCKETS, math.ceil(1 / rank_error)) if rank_error else FINE_BUCKETS
        )
        while True:
            unresolved = {}
            for (column, rank), histogram in pending.items():
                bucket = histogram.bucket_of(rank)
                values[column][rank] = bucket.value_near(
                    rank, int(rank_error * self.count(column))
                )
                if values[column][rank] is None:
                    unresolved[column, rank] = (column, bucket)
            if not unresolved:
                return values
            refined = self._split(sorted(set(unresolved.values())), num_buckets)
            pending = {key: refined[target] for key, target in unresolved.items()}

    def _split(
        self, targets: Sequence[tuple[str, _Bucket]], num_buckets: int
    ) -> dict[tuple[str, _Bucket], _Histogram]:
        """Split each target bucket into equal-width sub-buckets in a single scan."""
        columns = sorted({column for column, _ in targets})
        part_cases, fraction_cases = [], []
        for part, (column, bucket) in enumerate(targets):
            low = number(bucket.low)
            high = number(bucket.high)
            part_cases.append(
                f"WHEN position = {columns.index(column)} AND value >= {low} AND value <= {high} THEN {part}"
            )
            fraction_cases.append(
                f"WHEN {part} THEN (value - {low}) / ({high} - {low})"
            )
        bucketed_df = (
            stack_columns(self.df, columns)
            .selectExpr(f"CASE {' '.join(part_cases)} END AS part", "value")
            .filter("part IS NOT NULL")
            .selectExpr(
                "part",
                f"floor(CASE part {' '.join(fraction_cases)} END * {num_buckets}) AS bucket",
                "value",
            )
        )
        totals = _collect_bucket_totals(bucketed_df)
        refined = {}
        for part, (column, bucket) in enumerate(targets):
            refined[column, bucket] = _Histogram(
                _filter_by_part(totals, part), bucket.first_rank
            )
            if refined[column, bucket].size != bucket.size:
                raise RuntimeError(
                    f"The values of {column} changed between two scans of the table."
                )
        return refined


def _collect_bucket_totals(bucketed_df: DataFrame) -> pa.Table:
    aggregates = map(
        F.expr, ["count(*) AS size", "min(value) AS low", "max(value) AS high"]
    )
    return bucketed_df.groupBy("part", "bucket").agg(*aggregates).toArrow()


def _filter_by_part(totals: pa.Table, part: int) -> pa.Table:
    return totals.filter(pc.equal(totals["part"], part))
