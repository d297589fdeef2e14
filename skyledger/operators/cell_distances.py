"""The mean Euclidean distance from a row to each group of rows, without visiting the group's rows.

A cell's moments give the exact mean and variance of the squared distances from any row to the cell's rows, and from
those the mean plain distance follows closely. The true value lies between the distance to the cell's mean and the root
mean squared distance, which differ by at most the cell's spread. So each group is cut, and its cells are cut again,
until no cell's rows times spread is more than a small share of the group's. A cell of equal rows is exact.

Apart from the cutting, the functions here run inside tasks, on blocks of standardised rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

_MAX_CELL_FRACTION = 0.05
_CHILDREN_PER_CELL = 4

# A cell whose mean fourth-power radius exceeds its squared variance by this factor has a few far rows. It is cut into
# its core and the rest; any other is cut across its two widest axes.
_HEAVY_TAIL_THRESHOLD = 3.0

# Rows meet the groups' means in chunks of this many groups.
_GROUPS_PER_CHUNK = 64

# Adding this share of their terms keeps sums positive that cancel to zero between equal rows.
_ROUNDING_MARGIN = 1e-13


def row_terms(points: np.ndarray) -> np.ndarray:
    """(1, x, |x|^2), with one column for each row x. Squared distances are bilinear in these terms."""
    return np.vstack(
        [np.ones(len(points)), points.T, np.einsum("ij,ij->i", points, points)]
    ).copy(order="C")


def pair_products(terms: np.ndarray) -> np.ndarray:
    """The product of each pair of :func:`row_terms`. The first term is 1, so the terms themselves come first."""
    return np.vstack([term * terms[place:] for place, term in enumerate(terms)])


@dataclass(frozen=True)
class CellTree:
    """The cells of a grouping. The first ``num_groups`` are the groups; the children of a cell are consecutive.

    ``label`` gives each row of a block its group, or -1. Cells that have no ``moments`` yet wait for the next pass.
    """

    label: Callable[[np.ndarray], np.ndarray]
    num_groups: int
    groups: np.ndarray
    # For each measured cell: the summed pair products of its rows, and its first child, or 0 if it is not cut.
    moments: np.ndarray
    first_children: np.ndarray
    # Two linear forms of the row terms, whose signs choose the child.
    cuts: np.ndarray

    @classmethod
    def of_groups(
        cls, label: Callable[[np.ndarray], np.ndarray], num_groups: int, width: int
    ) -> CellTree:
        """One cell for each group, waiting to be measured."""
        moments = np.empty((0, (width + 2) * (width + 3) // 2))
        return cls(
            label,
            num_groups,
            np.arange(num_groups),
            moments,
            np.empty(0, int),
            np.empty((0, 2, width + 2)),
        )

    @property
    def num_waiting(self) -> int:
        return len(self.groups) - len(self.moments)

    @property
    def width(self) -> int:
        return self.cuts.shape[2] - 2

    def measure(self, block: np.ndarray, products: np.ndarray) -> np.ndarray:
        """The block's share of the moments of the waiting cells."""
        cells = self.label(block)
        terms = products[: self.width + 2].T.copy()
        # The last entry serves the rows without a group.
        first_children = np.append(
            self.first_children, np.zeros(self.num_waiting + 1, int)
        )
        while len(rows := np.flatnonzero(first_children[cells])):
            sides = np.einsum("rct,rt->cr", self.cuts[cells[rows]], terms[rows]) > 0
            cells[rows] = first_children[cells[rows]] + 2 * sides[0] + sides[1]
        slots = np.maximum(cells - len(self.moments) + 1, 0)
        return np.column_stack(
            [np.bincount(slots, line, self.num_waiting + 1)[1:] for line in products]
        )

    def grown(self, measured: np.ndarray) -> CellTree:
        """The tree with the moments of its waiting cells, and with those cut that are still too wide."""
        first = len(self.moments)
        first_children = np.append(self.first_children, np.zeros(len(measured), int))
        tree = replace(
            self,
            moments=np.vstack([self.moments, measured]),
            first_children=first_children,
        )
        sizes, means, variances = tree.shapes()
        from_centre = sizes * np.sqrt(
            variances + ((means - means[self.groups]) ** 2).sum(axis=1)
        )
        allowed = (
            _MAX_CELL_FRACTION
            * np.bincount(self.groups, from_centre * (first_children == 0))[self.groups]
        )
        is_wide = (sizes * np.sqrt(variances) > allowed)[first:]
        if first:
            # A cut that moved no row met only rounding, and would be made again and again.
            is_wide &= sizes[first:] < np.repeat(
                sizes[first:].reshape(-1, _CHILDREN_PER_CELL).sum(axis=1),
                _CHILDREN_PER_CELL,
            )
        wide = first + np.flatnonzero(is_wide)
        first_children[wide] = len(self.groups) + _CHILDREN_PER_CELL * np.arange(
            len(wide)
        )
        cuts = np.concatenate(
            [self.cuts, np.zeros((len(measured), *self.cuts.shape[1:]))]
        )
        cuts[wide] = _compute_splits(_mean_products(tree.moments[wide], self.width))
        return replace(
            tree,
            groups=np.append(
                self.groups, np.repeat(self.groups[wide], _CHILDREN_PER_CELL)
            ),
            cuts=cuts,
        )

    def shapes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each measured cell's number of rows, mean, and mean squared distance to the mean."""
        sizes = self.moments[:, 0]
        terms = self.moments[:, 1 : self.width + 2] / np.maximum(sizes, 1)[:, None]
        variances = terms[:, -1] - (terms[:, :-1] ** 2).sum(axis=1)
        return (
            sizes,
            terms[:, :-1],
            np.where(variances > _ROUNDING_MARGIN * terms[:, -1], variances, 0),
        )


@dataclass(frozen=True)
class LeafCells:
    """The uncut cells of a finished tree, ordered by group.

    With m the mean squared and q the mean fourth-power distance from a row to a cell's rows, ``_square`` times the
    row's terms gives m, and ``_blend`` times their pair products gives (3 m^2 + q) / 4. The mean distance is then
    m * sqrt(m / blend).
    """

    _label: Callable[[np.ndarray], np.ndarray]
    # For each group with rows: its number, its first cell, and its variance and square as one cell.
    _groups: np.ndarray
    _bounds: np.ndarray
    _group_variances: np.ndarray
    _group_square: np.ndarray
    _sizes: np.ndarray
    _square: np.ndarray
    _blend: np.ndarray

    @classmethod
    def of(cls, tree: CellTree) -> LeafCells:
        sizes, _, variances = tree.shapes()
        leaves = np.flatnonzero((tree.first_children == 0) & (sizes > 0))
        leaves = leaves[np.argsort(tree.groups[leaves], kind="stable")]
        groups, starts = np.unique(tree.groups[leaves], return_index=True)
        group_square, _ = _distance_coefficients(
            _mean_products(tree.moments[groups], tree.width)
        )
        coefficients = _distance_coefficients(
            _mean_products(tree.moments[leaves], tree.width)
        )
        bounds = np.append(starts, len(leaves))
        return cls(
            tree.label,
            groups,
            bounds,
            variances[groups],
            group_square,
            sizes[leaves],
            *coefficients,
        )

    def own_and_nearest(
        self, block: np.ndarray, products: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each row's mean distance to the other rows of its group, and the least to any other group.

        The first is NaN for a row that is alone or in none of these groups, the second infinite without another group.
        A row skips the cells of a group whose mean is further away than some other group is at most.
        """
        labels = self._label(block)
        terms = products[: self._square.shape[1]]
        own = np.full(len(block), np.nan)
        nearest = np.full(len(block), np.inf)
        ceiling = np.full(len(block), np.inf)
        for first in range(0, len(self._groups), _GROUPS_PER_CHUNK):
            chunk = slice(first, first + _GROUPS_PER_CHUNK)
            squares = np.where(
                self._groups[chunk, None] == labels,
                np.inf,
                self._group_square[chunk] @ terms,
            )
            ceiling = np.minimum(ceiling, squares.min(axis=0))
        ceiling += _ROUNDING_MARGIN * (1 + terms[-1] + ceiling)
        by_row = products.T.copy()
        for place, (first, last) in enumerate(pairwise(self._bounds)):
            is_member = labels == self._groups[place]
            is_rival = ~is_member & (
                self._group_square[place] @ terms - self._group_variances[place]
                <= ceiling
            )
            size = self._sizes[first:last].sum()
            if size > 1:
                own[is_member] = self._summed_distances(
                    by_row[is_member], first, last
                ) / (size - 1)
            to_group = self._summed_distances(by_row[is_rival], first, last) / size
            nearest[is_rival] = np.minimum(nearest[is_rival], to_group)
        return own, nearest

    def _summed_distances(
        self, products: np.ndarray, first: int, last: int
    ) -> np.ndarray:
        """This is where the time goes, so it works in place."""
        square = products[:, : self._square.shape[1]] @ self._square[first:last].T
        distances = products @ self._blend[first:last].T
        np.divide(square, distances, out=distances)
        np.sqrt(np.abs(distances, out=distances), out=distances)
        distances *= square
        return distances @ self._sizes[first:last]


def _mean_products(moments: np.ndarray, width: int) -> np.ndarray:
    """For each cell, the mean product of every two row terms, as a symmetric matrix."""
    first, second = np.triu_indices(width + 2)
    means = np.empty((len(moments), width + 2, width + 2))
    means[:, first, second] = means[:, second, first] = moments / moments[:, :1]
    return means


def _compute_splits(mean_products: np.ndarray) -> np.ndarray:
    means = mean_products[:, 0, 1:-1]
    spreads, axes = np.linalg.eigh(
        mean_products[:, 1:-1, 1:-1] - means[:, :, None] * means[:, None, :]
    )
    variances = spreads.sum(axis=1)
    ones = np.ones(len(means))
    widest, next_widest = (
        np.column_stack([-(axis * means).sum(axis=1), axis, 0 * ones])
        for axis in (axes[:, :, -1], axes[:, :, -min(2, means.shape[1])])
    )
    sphere = np.column_stack([(means**2).sum(axis=1) - variances, -2 * means, ones])
    fourth_powers = (
        np.einsum("ci,cij,cj->c", sphere, mean_products, sphere) + variances**2
    )
    has_far_rows = fourth_powers > _HEAVY_TAIL_THRESHOLD * variances**2
    return np.stack(
        [widest, np.where(has_far_rows[:, None], sphere, next_widest)], axis=1
    )


def _distance_coefficients(mean_products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``_square`` and ``_blend`` of :class:`Cells`."""
    first, second = np.triu_indices(mean_products.shape[1])
    # |x - y|^2 = 1 * |y|^2 - 2 x.y + |x|^2 * 1
    form = np.diag([0.0, *[-2.0] * (mean_products.shape[1] - 2), 0.0])
    form[0, -1] = form[-1, 0] = 1 + _ROUNDING_MARGIN
    square = mean_products[:, 0] @ form
    blend = (
        3 * square[:, :, None] * square[:, None, :] + form @ mean_products @ form
    ) / 4
    by_pair = blend[:, first, second] * np.where(
        first == second, 1 + _ROUNDING_MARGIN, 2
    )
    by_pair[:, 0] += np.finfo(float).tiny
    return square, by_pair
