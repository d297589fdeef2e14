"""K-means on the full dataset, for several values of k at once.

MLlib's estimator does not support restarts or missing values and fits one k at a time, so a sweep over eight
values of k with ten restarts would take over a thousand passes. Here each pass over the data updates
every active restart for every k.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from skyledger.functions.literals import number, quoted
from skyledger.operators.blocks import RowBlocks, row_blocks
from skyledger.operators.distances import nearest
from skyledger.operators.seeding import SAMPLING_ROUNDS, Candidates

logger = logging.getLogger(__name__)

RESTARTS = 10
MAX_PASSES = 100

# A clustering has converged when at most this fraction of rows is closer to another cluster's mean.
CONVERGENCE_FRACTION = 0.002


@dataclass(frozen=True)
class Clustering:
    """Cluster ``centres`` and the per-cluster statistics from assigning each row to its nearest centre."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    wcss: np.ndarray

    @property
    def k(self) -> int:
        return len(self.centres)

    @classmethod
    def empty(cls, n_features: int) -> Clustering:
        """Return the clustering of an empty dataset."""
        return cls(
            np.empty((0, n_features)),
            np.empty(0, dtype=np.int64),
            np.empty((0, n_features)),
            np.empty(0),
        )


class _RestartState(NamedTuple):
    """The state of one restart: the centres for the next pass and the clustering from the previous pass, if any."""

    centres: np.ndarray
    last: Clustering | None = None


@dataclass(frozen=True)
class PointCloud:
    """Feature columns cached for repeated passes. Each block's trailing columns hold random values for seeding."""

    features: Sequence[str]
    seed: int
    blocks: RowBlocks

    def cluster(self, cluster_counts: Sequence[int]) -> dict[int, Clustering]:
        """Fit a clustering for each k, capping k at the number of distinct rows.

        After each Lloyd iteration, only the best third of each k's restarts by total WCSS is kept. Each pass also
        checks for convergence: the best restart's previous clustering is accepted once few rows would be reassigned.
        """
        candidates = Candidates.gather(self.blocks, max(cluster_counts))
        k_values = sorted(
            {min(k, len(candidates.points)) for k in cluster_counts} - {0}
        )
        active_restarts = {k: self._restarts(candidates, k) for k in k_values}
        best_by_k = {}
        for iteration in range(MAX_PASSES):
            if not active_restarts:
                break
            runs = [run for restarts in active_restarts.values() for run in restarts]
            totals = self.blocks.total(partial(_cluster_totals, runs))
            run_stats = iter(
                np.split(totals, np.cumsum([len(run.centres) for run in runs]))
            )
            for k, restarts in list(active_restarts.items()):
                results = sorted(
                    (
                        (
                            _build_clustering(run.centres, stats),
                            run.last,
                            stats[:, 0].sum(),
                        )
                        for run, stats in zip(restarts, run_stats)
                    ),
                    key=lambda result: result[0].wcss.sum(),
                )
                best_by_k[k], previous, n_reassigned = results[0]
                if (
                    previous is not None
                    and previous.sizes.all()
                    and n_reassigned <= CONVERGENCE_FRACTION * previous.sizes.sum()
                ):
                    best_by_k[k] = previous
                    del active_restarts[k]
                else:
                    active_restarts[k] = [
                        (
                            _RestartState(candidates.refill(fit.means), fit)
                            if iteration
                            else _RestartState(candidates.polish(fit.means))
                        )
                        for fit, *_ in results[: math.ceil(len(results) / 3)]
                    ]
        if active_restarts:
            logger.warning(
                "K-means has not settled after %d passes for k in %s.",
                MAX_PASSES,
                list(active_restarts),
            )
        return best_by_k

    def cluster_once(self, k: int) -> Clustering:
        """Fit ``k`` clusters, capping ``k`` at the number of distinct rows."""
        return next(
            iter(self.cluster([k]).values()), Clustering.empty(len(self.features))
        )

    def _restarts(self, candidates: Candidates, k: int) -> list[_RestartState]:
        """Initialise the restarts and deduplicate them, since identical initial centres give identical results."""
        initial_centres = [
            candidates.start(k, np.random.default_rng([abs(self.seed), k, n]))
            for n in range(RESTARTS)
        ]
        return list(
            {
                centres.astype(np.float32).tobytes(): _RestartState(centres)
                for centres in initial_centres
            }.values()
        )


@contextmanager
def point_cloud(
    df: DataFrame, features: Sequence[str], row_key: str, seed: int
) -> Iterator[PointCloud]:
    """Cache the features, which must be finite or null. The unique ``row_key`` makes results reproducible."""
    hashes = [
        f"shiftrightunsigned(xxhash64({number(seed)}, {n}, {quoted(row_key)}), 12)"
        for n in range(SAMPLING_ROUNDS)
    ]
    exponential_draws = [
        f"-ln(({bits} + 0.5D) / pow(2, 52)) AS _time{n}"
        for n, bits in enumerate(hashes)
    ]
    points_df = df.selectExpr(*map(quoted, features), *exponential_draws)
    with row_blocks(points_df, points_df.columns) as blocks:
        yield PointCloud(features, seed, blocks)


def _cluster_totals(runs: Sequence[_RestartState], block: np.ndarray) -> np.ndarray:
    """Compute newly assigned rows, total rows, and feature counts, sums and sums of squares per run and cluster."""
    points = block[:, :-SAMPLING_ROUNDS].copy()
    values = np.nan_to_num(points)
    moments = np.column_stack(
        [np.ones(len(points)), ~np.isnan(points), values, values * values]
    )
    totals = []
    for centres, previous in runs:
        labels = nearest(points, centres)
        reassigned_labels = (
            labels
            if previous is None
            else labels[labels != nearest(points, previous.centres)]
        )
        membership = labels == np.arange(len(centres))[:, None]
        totals.append(
            np.column_stack(
                [
                    np.bincount(reassigned_labels, minlength=len(centres)),
                    membership @ moments,
                ]
            )
        )
    return np.vstack(totals)


def _build_clustering(centres: np.ndarray, totals: np.ndarray) -> Clustering:
    sizes, (counts, sums, sum_squares) = totals[:, 1], np.hsplit(totals[:, 2:], 3)
    means = np.divide(sums, counts, out=np.full_like(sums, np.nan), where=counts > 0)
    return Clustering(
        centres,
        sizes.astype(np.int64),
        means,
        np.fmax(sum_squares - sums * means, 0).sum(axis=1),
    )
