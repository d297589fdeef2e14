"""Exact-size stratified random sampling, independent of row order and partitioning.

Rows are ranked by a seeded hash of their unique bigint key, which is collision-free for a single
bigint. A stratum's sample is every row whose hash is at most the hash at the target rank, so
sampling is a filter and no stratum is ever sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.order_statistics import OrderStatistics

StratumSizes = Mapping[Hashable, int]


@dataclass(frozen=True)
class StratifiedSample:
    """A sample predicate (``is_drawn``) with each stratum's row count (``sizes``) and sample size (``quotas``)."""

    is_drawn: Column
    sizes: StratumSizes
    quotas: StratumSizes

    @property
    def num_drawn(self) -> int:
        return sum(self.quotas.values())

    @property
    def num_left(self) -> int:
        return sum(self.sizes.values()) - self.num_drawn


def sample_by_stratum(
    df: DataFrame,
    row_key: str,
    stratum_column: str,
    strata: Sequence[Hashable],
    allocate: Callable[[StratumSizes], StratumSizes],
    seed: int,
) -> StratifiedSample:
    """Sample each of the given strata, using ``allocate`` to map stratum sizes to sample sizes."""
    row_hash = F.xxhash64(F.lit(seed), F.col(row_key).cast("bigint"))
    hashes = {
        stratum: F.when(F.col(stratum_column) == stratum, row_hash)
        for stratum in strata
    }
    aliases = {stratum: f"stratum_{index}" for index, stratum in enumerate(strata)}
    statistics = OrderStatistics.scan(
        df.select(*(hashes[stratum].alias(name) for stratum, name in aliases.items())),
        list(aliases.values()),
    )
    sizes = {stratum: statistics.count(name) for stratum, name in aliases.items()}
    quotas = allocate(sizes)
    cutoff_ranks = {stratum: quota - 1 for stratum, quota in quotas.items() if quota}
    cutoff_hashes = statistics.values_at(
        {aliases[stratum]: [rank] for stratum, rank in cutoff_ranks.items()}
    )
    predicates = [
        hashes[stratum] <= cutoff_hashes[aliases[stratum]][rank]
        for stratum, rank in cutoff_ranks.items()
    ]
    return StratifiedSample(F.coalesce(*predicates, F.lit(False)), sizes, quotas)


def proportional_quotas(sizes: StratumSizes, share: float) -> StratumSizes:
    """Allocate the fraction ``share`` of all rows, rounded up, across strata by the largest remainder method."""
    total = sum(sizes.values())
    sample_size = math.ceil(Fraction(share).limit_denominator() * total)
    exact_quotas = {
        stratum: Fraction(size * sample_size, total or 1)
        for stratum, size in sizes.items()
    }
    quotas = {stratum: math.floor(quota) for stratum, quota in exact_quotas.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: quotas[stratum] - exact_quotas[stratum]
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def equal_quotas(sizes: StratumSizes, count: int) -> StratumSizes:
    """Allocate ``count`` rows to each stratum, capped at the stratum size."""
    return {stratum: min(size, count) for stratum, size in sizes.items()}
