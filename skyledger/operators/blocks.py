"""Numeric rows cached as dense blocks for iterative algorithms.

Each pass is one Spark job: tasks apply a NumPy function to their blocks and return only partial aggregates.
The cache keeps its lineage, so blocks on a lost executor are recomputed from the source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from skyledger.functions.literals import quoted
from skyledger.storage.workspace import checkpoint

ROWS_PER_BLOCK = 8192

# Partial aggregates are tree-reduced on the executors until the data to collect fits within this limit.
MAX_COLLECTED_BYTES = 64 * 2**20

_BLOB_SCHEMA = "blob binary"

BlockMapper = Callable[[np.ndarray], np.ndarray]
BlockReducer = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class RowBlocks:
    """Dense blocks of rows with ``width`` doubles each. Nulls are stored as NaN."""

    width: int
    _blocks: DataFrame
    _partitions: int

    def total(self, mapper: BlockMapper) -> np.ndarray:
        """Sum ``mapper(block)`` over all blocks. ``mapper`` must return the same shape for every block."""
        zero = np.asarray(mapper(np.empty((0, self.width))), dtype=np.float64)
        return self._reduce(mapper, np.add, zero, zero.shape, zero.nbytes)

    def least(
        self, rank_rows: Callable[[np.ndarray], np.ndarray], count: int
    ) -> np.ndarray:
        """Apply ``rank_rows`` to each block and return the ``count`` distinct rows with the smallest sort keys.

        The sort key is the first output column. It is ignored when deduplicating and dropped from the result.
        """
        empty = rank_rows(np.empty((0, self.width)))
        merge = partial(_merge_smallest_distinct, count)
        shape = (-1, empty.shape[1])
        return self._reduce(
            lambda block: merge(empty, rank_rows(block)),
            merge,
            empty,
            shape,
            8 * count * shape[1],
        )[:, 1:]

    def rewritten(self, change: Callable[[np.ndarray], np.ndarray]) -> RowBlocks:
        """Apply ``change`` to each block and checkpoint the result, so that repeated calls do not grow the lineage."""
        mapped_df = self._blocks.mapInArrow(
            partial(_map_blocks, change, self.width), _BLOB_SCHEMA
        )
        return RowBlocks(
            change(np.empty((0, self.width))).shape[1],
            checkpoint(mapped_df),
            self._partitions,
        )

    def _reduce(
        self,
        of_block: BlockMapper,
        merge: BlockReducer,
        zero: np.ndarray,
        shape: tuple[int, ...],
        partial_bytes: int,
    ) -> np.ndarray:
        partials_df = self._blocks.mapInArrow(
            partial(_aggregate_blocks, of_block, merge, (-1, self.width)), _BLOB_SCHEMA
        )
        num_partitions = self._partitions
        merge_partials = partial(_aggregate_blocks, np.asarray, merge, shape)
        while (
            num_partitions > 1 and num_partitions * partial_bytes > MAX_COLLECTED_BYTES
        ):
            num_partitions = math.isqrt(num_partitions)
            partials_df = partials_df.repartition(num_partitions).mapInArrow(
                merge_partials, _BLOB_SCHEMA
            )
        return reduce(
            merge,
            (np.frombuffer(row.blob).reshape(shape) for row in partials_df.collect()),
            zero,
        )


@contextmanager
def row_blocks(
    df: DataFrame, columns: Sequence[str], complete_only: bool = False
) -> Iterator[RowBlocks]:
    """Cache the columns as blocks for the duration of the ``with`` statement.

    ``complete_only`` drops rows containing a null. Unlike a filter, it does not make Spark evaluate each column twice.
    """
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS x{i}" for i, name in enumerate(columns))
    )
    num_partitions = numeric_df.rdd.getNumPartitions()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * num_partitions <= parallelism:
        numeric_df = numeric_df.repartition(parallelism)
        num_partitions = parallelism
    blocks_df = numeric_df.mapInArrow(
        partial(_pack_blocks, complete_only), _BLOB_SCHEMA
    ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield RowBlocks(len(columns), blocks_df, num_partitions)
    finally:
        blocks_df.unpersist()


def _pack_blocks(
    complete_only: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        if complete_only:
            rows = rows[~np.isnan(rows).any(axis=1)]
        for start in range(0, len(rows), ROWS_PER_BLOCK):
            yield _serialise_block(rows[start : start + ROWS_PER_BLOCK])


def _aggregate_blocks(
    of_block: BlockMapper,
    merge: BlockReducer,
    shape: tuple[int, ...],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partials = map(of_block, _unpack_blocks(batches, shape))
    if (first := next(partials, None)) is not None:
        yield _serialise_block(reduce(merge, partials, first))


def _merge_smallest_distinct(
    count: int, some: np.ndarray, more: np.ndarray
) -> np.ndarray:
    rows, index_by_key = np.vstack([some, more]), {}
    for index in np.argsort(rows[:, 0]):
        index_by_key.setdefault(rows[index, 1:].tobytes(), index)
        if len(index_by_key) == count:
            break
    return rows[list(index_by_key.values())]


def _map_blocks(
    change: Callable, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _serialise_block(change(block))
        for block in _unpack_blocks(batches, (-1, width))
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, ...]
) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(blob.as_buffer()).reshape(shape)
        for batch in batches
        for blob in batch.column(0)
    )


def _serialise_block(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "blob": pa.array(
                [np.asarray(values, dtype=np.float64).tobytes()], pa.binary()
            )
        }
    )
