"""Estimate the mean silhouette score with Euclidean distance, in time linear in the row count.

The exact score needs all pairwise distances. MLlib avoids that by using squared Euclidean distance, which gives a
different score. This module takes a few passes to split each group into compact cells and aggregate their moments,
then a final pass to score every row against the cells of the groups that could be nearest. All rows contribute to both
the cells and the score, with no sampling. The estimate is exact when the rows within each cell are identical, and is
within 0.01 of the exact score on every distribution tested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.literals import quoted
from skyledger.operators.blocks import RowBlocks, row_blocks
from skyledger.operators.cell_distances import (
    LeafCells,
    CellTree,
    pair_products,
    row_terms,
)
from skyledger.operators.distances import nearest
from skyledger.operators.encoding import CODE_SUFFIX, CodeBook
from skyledger.operators.kmeans import Clustering, PointCloud
from skyledger.operators.small_tables import create_inline_table

# Maximum number of groups per column whose cells a task holds at once. Additional groups need extra passes, with
# each row carrying its intermediate distances forward.
GROUPS_PER_PASS = 20_000

# Mean distances below this many standard deviations are floating-point error between identical rows.
_NO_DISTANCE = 1e-9

_SCORE_SCHEMA = "group_column string, n_groups bigint, n_rows bigint, wcss double, silhouette double"


@dataclass(frozen=True)
class ClusteringSweep:
    """Clusterings of the same standardised rows and their mean silhouette scores, keyed by cluster count."""

    clusterings: Mapping[int, Clustering]
    silhouettes: Mapping[int, float]

    @classmethod
    def run(cls, points: PointCloud, cluster_counts: Sequence[int]) -> ClusteringSweep:
        """Fit and score k-means for each k (2 or more), skipping any k above the number of distinct rows."""
        fits = {
            k: fit
            for k, fit in points.cluster(cluster_counts).items()
            if k in cluster_counts
        }
        blocks = points.blocks
        num_features = len(points.features)
        trees = [
            CellTree.of_groups(partial(_nearest_centre, fit.centres), k, num_features)
            for k, fit in fits.items()
        ]
        score_sums = (
            blocks.total(
                _DistanceCalculator.of(_grow_trees(blocks, trees), blocks.width).scores
            )
            if fits
            else []
        )
        return cls(
            fits,
            {
                k: float(score_sum / fits[k].sizes.sum())
                for k, score_sum in zip(fits, score_sums)
            },
        )

    @property
    def best_k(self) -> int | None:
        """The k with the highest silhouette score (the smallest on ties), or None if the rows cannot be clustered."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get, default=None)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the within-cluster sum of squares and silhouette score for each k, flagging the best k."""
        rows = [
            (k, fit.wcss.sum(), self.silhouettes[k], k == self.best_k)
            for k, fit in self.clusterings.items()
        ]
        return create_inline_table(
            spark, rows, "k int, wcss double, silhouette double, is_best boolean"
        )


def score_groupings(
    df: DataFrame, features: Sequence[str], columns: Sequence[str], row_key: str
) -> DataFrame:
    """Compute the within-cluster sum of squares and mean silhouette score, using each string column as labels.

    Rows with a null label are excluded. The silhouette score is null for columns with fewer than two groups.
    """
    codebook = CodeBook.learn(df, columns)
    labels = {
        name: F.expr(f"IF({quoted(name)} IS NULL, -1, {quoted(name + CODE_SUFFIX)})")
        for name in columns
    }
    cardinalities = {
        index: codebook.sizes[name] for index, name in enumerate(columns, len(features))
    }
    totals, calculator = np.zeros((len(columns), 3)), None
    with row_blocks(
        codebook.encode(df, row_key).withColumns(labels), [*features, *columns]
    ) as cached_blocks:
        blocks = cached_blocks
        for start in range(0, max(*cardinalities.values(), 1), GROUPS_PER_PASS):
            if calculator is not None:
                blocks = blocks.rewritten(calculator.with_distances)
            batches = [
                _GroupCodeRange(index, start, min(max(n - start, 1), GROUPS_PER_PASS))
                for index, n in cardinalities.items()
            ]
            trees = _grow_trees(
                blocks,
                [
                    CellTree.of_groups(batch.label, batch.size, len(features))
                    for batch in batches
                ],
            )
            calculator = _DistanceCalculator.of(trees, cached_blocks.width)
            totals += [_summarise_tree(tree) for tree in trees]
        score_sums = blocks.total(calculator.scores)
    rows = [
        (
            name,
            int(num_groups),
            int(num_rows),
            wcss,
            score_sum / num_rows if num_groups > 1 else None,
        )
        for name, (num_groups, num_rows, wcss), score_sum in zip(
            columns, totals, score_sums
        )
    ]
    return create_inline_table(df.sparkSession, rows, _SCORE_SCHEMA)


@dataclass(frozen=True)
class _DistanceCalculator:
    """Computes row-to-cell distances for several groupings in the same pass.

    Block columns after the first ``own_columns`` hold the distances computed in earlier passes.
    """

    cells: Sequence[LeafCells]
    width: int
    own_columns: int

    @classmethod
    def of(
        cls, trees: Sequence[CellTree], num_input_columns: int
    ) -> _DistanceCalculator:
        return cls(list(map(LeafCells.of, trees)), trees[0].width, num_input_columns)

    def with_distances(self, block: np.ndarray) -> np.ndarray:
        """Return the block with two columns per grouping: the mean intra-cluster and nearest-cluster distances."""
        products = pair_products(row_terms(block[:, : self.width]))
        previous = block[:, self.own_columns :]
        current = np.column_stack(
            [
                column
                for cells in self.cells
                for column in cells.own_and_nearest(block, products)
            ]
        )
        return np.hstack(
            [
                block[:, : self.own_columns],
                np.fmin(current, previous) if previous.size else current,
            ]
        )

    def scores(self, block: np.ndarray) -> np.ndarray:
        """Sum the silhouette scores for each grouping. Unlabelled rows and singleton groups contribute 0."""
        distances = self.with_distances(block)[:, self.own_columns :]
        within = distances[:, 0::2]
        between = distances[:, 1::2]
        max_distance = np.maximum(within, between)
        is_defined = np.isfinite(max_distance) & (max_distance > _NO_DISTANCE)
        return np.divide(
            between - within,
            max_distance,
            out=np.zeros_like(max_distance),
            where=is_defined,
        ).sum(axis=0)


@dataclass(frozen=True)
class _GroupCodeRange:
    """A range of ``size`` group codes starting at ``first``, read from the block column at index ``place``."""

    place: int
    first: int
    size: int

    def label(self, block: np.ndarray) -> np.ndarray:
        labels = block[:, self.place].astype(np.int64) - self.first
        return np.where((labels >= 0) & (labels < self.size), labels, -1)


def _nearest_centre(centres: np.ndarray, block: np.ndarray) -> np.ndarray:
    return nearest(block[:, : centres.shape[1]].copy(), centres)


def _grow_trees(blocks: RowBlocks, trees: Sequence[CellTree]) -> list[CellTree]:
    """Grow the trees until none has pending cells, sharing each pass across trees."""
    trees = list(trees)
    while pending := {
        index: tree for index, tree in enumerate(trees) if tree.num_waiting
    }:
        moments = blocks.total(partial(_cell_moments, list(pending.values())))
        for index, chunk in zip(
            pending,
            np.split(
                moments, np.cumsum([tree.num_waiting for tree in pending.values()])
            ),
        ):
            trees[index] = trees[index].grown(chunk)
    return trees


def _cell_moments(trees: Sequence[CellTree], block: np.ndarray) -> np.ndarray:
    products = pair_products(row_terms(block[:, : trees[0].width]))
    return np.vstack([tree.measure(block, products) for tree in trees])


def _summarise_tree(tree: CellTree) -> tuple[int, float, float]:
    """Return the number of non-empty groups, the row count and the within-cluster sum of squares."""
    sizes, _, variances = (statistic[: tree.num_groups] for statistic in tree.shapes())
    return np.count_nonzero(sizes), sizes.sum(), sizes @ variances
