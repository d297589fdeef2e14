"""Initialise k-means centres from the full dataset using k-means|| (Bahmani et al., 2012).

Each sampling round adds candidates with probability proportional to their squared distance from the existing ones, so
even very small distant clusters are found. A final pass aggregates each row into the Voronoi cell of its nearest
candidate, and into a subcell given by its orthant relative to that candidate. Initial centres are chosen from the cells
and refined on the subcells, so few further passes over the full dataset are needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np

from skyledger.operators.blocks import RowBlocks
from skyledger.operators.distances import nearest, squared_distances

CANDIDATES_PER_CENTRE = 16
SAMPLING_ROUNDS = 3

_SIDES = 6
_MOVES_PER_START = 3
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.001


@dataclass(frozen=True)
class Candidates:
    """The means of small cells that partition the dataset, weighted by row count."""

    points: np.ndarray
    weights: np.ndarray
    finer: Candidates | None = None

    @classmethod
    def gather(cls, blocks: RowBlocks, k: int) -> Candidates:
        """Sample candidates for up to ``k`` centres. Blocks must end with one positive random column per round."""
        points = np.empty((0, blocks.width - SAMPLING_ROUNDS))
        for round_index in range(SAMPLING_ROUNDS):
            sampled = blocks.least(
                partial(_sample_by_squared_distance, points, round_index),
                CANDIDATES_PER_CENTRE * k,
            )
            if not len(sampled):
                break
            points = np.vstack([points, sampled])
        if not len(points):
            return cls(points, np.empty(0))
        totals = blocks.total(partial(_cell_totals, points))
        return cls._of_totals(totals.sum(axis=1), cls._of_totals(np.vstack(totals)))

    @classmethod
    def _of_totals(
        cls, totals: np.ndarray, subcells: Candidates | None = None
    ) -> Candidates:
        totals = totals[totals[:, 0] > 0]
        return cls(_compute_means(totals[:, 1:]), totals[:, 0], subcells)

    def start(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Choose initial centres with k-means++ and refine them on the cells.

        Lloyd's algorithm only moves centres locally, so a local search then tries swapping single centres for
        high-cost points. This finds the best solution far more often than additional random restarts would.
        """
        centres = self.points[:0]
        for _ in range(k):
            centres = self._with_another_centre(centres, rng)
        best = self._settle(centres)
        for _ in range(_MOVES_PER_START):
            swapped = np.delete(
                self._with_another_centre(best[1], rng), rng.integers(k), axis=0
            )
            best = min(best, self._settle(swapped), key=lambda result: result[0])
        return best[1]

    def polish(self, centres: np.ndarray) -> np.ndarray:
        """Refine the centres by running Lloyd's algorithm on the subcells."""
        return self.finer._settle(self.refill(centres))[1]

    def refill(self, centres: np.ndarray) -> np.ndarray:
        """Relocate the all-NaN centres of empty clusters to the points farthest from their nearest centre."""
        new_centres = centres.copy()
        for empty_index in np.flatnonzero(np.isnan(centres).all(axis=1)):
            new_centres[empty_index] = self.points[self._gaps(new_centres).argmax()]
        return new_centres

    def _with_another_centre(
        self, centres: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Add a centre sampled by weighted squared distance. Points at infinite distance take priority."""
        sq_distances = self._gaps(centres)
        weights = self.weights * (
            np.isinf(sq_distances) if np.isinf(sq_distances).any() else sq_distances
        )
        index = rng.choice(
            len(weights), p=weights / weights.sum() if weights.any() else None
        )
        return np.vstack([centres, self.points[index]])

    @cached_property
    def _counts_and_sums(self) -> np.ndarray:
        return (
            np.hstack([~np.isnan(self.points), np.nan_to_num(self.points)])
            * self.weights[:, None]
        )

    def _settle(self, centres: np.ndarray) -> tuple[float, np.ndarray]:
        labels = np.full(len(self.points), -1)
        for _ in range(_MAX_ITERATIONS):
            labels, previous_labels = nearest(self.points, centres), labels
            membership = labels == np.arange(len(centres))[:, None]
            if (
                self.weights[labels != previous_labels].sum()
                <= _CONVERGENCE_TOLERANCE * self.weights.sum()
            ):
                break
            centres = self.refill(_compute_means(membership @ self._counts_and_sums))
        cost = self.weights @ np.nansum((self.points - centres[labels]) ** 2, axis=1)
        # Order clusters by their first member so that restarts that find the same clusters assign the same labels.
        return (
            float(cost),
            centres[np.argsort(membership.argmax(axis=1), kind="stable")],
        )

    def _gaps(self, centres: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to its nearest centre."""
        return squared_distances(self.points, centres).min(axis=1, initial=np.inf)


def _sample_by_squared_distance(
    candidates: np.ndarray, draw: int, block: np.ndarray
) -> np.ndarray:
    """Return the rows that differ from all candidates, each prefixed with a sampling key.

    The key is the row's random value for round ``draw`` divided by its squared distance to the nearest candidate.
    With exponentially distributed values, the smallest keys form a weighted sample without replacement.
    """
    points = block[:, :-SAMPLING_ROUNDS]
    random_values = block[:, draw - SAMPLING_ROUNDS]
    weights = np.ones(len(points))
    if len(candidates):
        weights = np.nansum(
            (points - candidates[nearest(points, candidates)]) ** 2, axis=1
        )
    return np.column_stack(
        [random_values[weights > 0] / weights[weights > 0], points[weights > 0]]
    )


def _cell_totals(candidates: np.ndarray, block: np.ndarray) -> np.ndarray:
    points = block[:, :-SAMPLING_ROUNDS]
    cell_ids = nearest(points, candidates)
    orthant_bits = (points > candidates[cell_ids])[:, :_SIDES]
    subcell_ids = (cell_ids << _SIDES) + orthant_bits @ (
        1 << np.arange(orthant_bits.shape[1])
    )
    terms = [np.ones(len(points)), *~np.isnan(points.T), *np.nan_to_num(points.T)]
    totals = np.column_stack(
        [np.bincount(subcell_ids, term, len(candidates) << _SIDES) for term in terms]
    )
    return totals.reshape(len(candidates), -1, len(terms))


def _compute_means(counts_and_sums: np.ndarray) -> np.ndarray:
    counts, sums = counts_and_sums.reshape(len(counts_and_sums), 2, -1).swapaxes(0, 1)
    return np.divide(sums, counts, out=np.full_like(sums, np.nan), where=counts > 0)
