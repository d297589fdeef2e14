"""Find which of each document's keys also occur elsewhere in the corpus, shuffling only a few bytes per key.

Documents are hash-partitioned by id into shards that fit in a task, so duplicates and sources are evenly distributed.
Each shard emits its *distinct* keys, serialised as one row per key range. Each range is aggregated, and only keys found
in multiple documents are sent back to the shards that emitted them. Even a hot key is shuffled at most once per shard.
Keys are truncated for the shuffle, so collisions can cause false positives but never false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.scratch import get_shuffle_partitions
from skyledger.llm.text import Texts, run_bounds
from skyledger.settings import require_positive

SHARD_BYTES = 8 * 2**20

# Equal-length arrays, sorted by "key". "holders" is the document frequency. It and any extra fields are summed, except
# "place", which is a position within a shard and is aggregated to the key's first position in the corpus.
KeyStats = dict[str, np.ndarray]


@dataclass(frozen=True)
class Sharding:
    """The number of shards, which equals the number of key ranges, and the number of tasks that process them."""

    shards: int
    tasks: int

    @classmethod
    def of(cls, spark: SparkSession, corpus_bytes: int, shard_bytes: int) -> Sharding:
        """Create a sharding with an equal number of shards per task, averaging at most ``shard_bytes`` of text each."""
        require_positive("the size of a shard", shard_bytes)
        num_tasks = get_shuffle_partitions(spark)
        return cls(
            num_tasks * max(1, math.ceil(corpus_bytes / shard_bytes / num_tasks)),
            num_tasks,
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column by hashing ``doc_id``."""
        return df.withColumn(
            "shard", F.expr(f"int(pmod(xxhash64(doc_id), {self.shards}))")
        )

    def grouped(self, df: DataFrame, column: str = "shard") -> GroupedData:
        """Repartition and group by shard or range id, with the same number of groups in each task."""
        return df.repartitionById(self.tasks, column).groupBy(column)

    def short_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate uniform 64-bit hashes to a range id followed by 32 bits. Only those 32 bits are sent per key."""
        return (
            ((hashes >> 32) * self.shards >> 32 << 32) | (hashes & 0xFFFFFFFF)
        ).view(np.int64)

    def report(self, shard: int, stats: KeyStats) -> pa.Table:
        """Serialise the statistics for a shard's distinct short keys into rows matching :func:`key_stats_schema`."""
        table = _serialise_key_stats(stats, "range", stats["key"] >> 32, np.uint32)
        return table.append_column(
            "shard", pa.array(np.full(len(table), shard, np.int32))
        )

    def shared_keys(self, stats_df: DataFrame) -> DataFrame:
        """Return each ``shard``'s corpus-wide totals for keys in multiple documents, for :func:`read_key_stats`."""
        fields = [name for name in stats_df.columns if name not in ("range", "shard")]
        return self.grouped(stats_df, "range").applyInArrow(
            lambda table: _aggregate_key_stats(table, fields),
            _serialised_schema("shard", fields),
        )


def key_stats_schema(fields: Iterable[str]) -> str:
    """Return the DDL schema for a shard's serialised key statistics with the given fields."""
    return f"{_serialised_schema('range', fields)}, shard int"


def read_key_stats(table: pa.Table, fields: Iterable[str]) -> KeyStats:
    """Deserialise the aggregated statistics returned to a shard, sorted by key."""
    table = table.filter(table["key"].is_valid())
    stats = {name: _deserialise_column(table[name], np.int64)[0] for name in fields}
    return _take_key_stats(stats, np.argsort(stats["key"]))


def find_keys(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``lookup_keys`` present in ``sorted_keys``, and their indices in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, lookup_keys)
    found = (
        sorted_keys.take(indices, mode="clip") == lookup_keys
        if len(sorted_keys)
        else np.zeros(lookup_keys.shape, bool)
    )
    return found, indices[found]


def _aggregate_key_stats(table: pa.Table, fields: list[str]) -> pa.Table:
    stats = {
        name: _deserialise_column(table[name], np.uint32)[0].astype(np.int64)
        for name in fields
    }
    stats["shard"] = np.repeat(
        table["shard"].to_numpy().astype(np.int64),
        _deserialise_column(table["key"], np.uint32)[1],
    )
    stats = _take_key_stats(stats, np.argsort(stats["key"]))
    shard_ids = stats.pop("shard")
    keys = stats.pop("key") | table["range"][0].as_py() << 32
    bounds = run_bounds(keys)

    def aggregate_field(name: str) -> np.ndarray:
        reducer, values = (
            (np.minimum, stats[name] | shard_ids << 32)
            if name == "place"
            else (np.add, stats[name])
        )
        return np.repeat(reducer.reduceat(values, bounds[:-1]), np.diff(bounds))

    shared_indices = np.flatnonzero(aggregate_field("holders") > 1)
    shared_indices = shared_indices[
        np.argsort(shard_ids[shared_indices], kind="stable")
    ]
    totals = {
        name: (keys if name == "key" else aggregate_field(name))[shared_indices]
        for name in fields
    }
    return _serialise_key_stats(totals, "shard", shard_ids[shared_indices], np.int64)


def _serialise_key_stats(
    stats: KeyStats, group_column: str, sorted_group_ids: np.ndarray, dtype: type
) -> pa.Table:
    bounds = run_bounds(sorted_group_ids)
    offsets = pa.py_buffer((bounds * np.dtype(dtype).itemsize).astype(np.int32))
    columns = {
        name: pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, offsets, pa.py_buffer(values.astype(dtype))],
        )
        for name, values in stats.items()
    }
    return pa.table(
        {group_column: sorted_group_ids[bounds[:-1]].astype(np.int32), **columns}
    )


def _deserialise_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = Texts.of(column.combine_chunks())
    return data.view(dtype), np.diff(bounds) // np.dtype(dtype).itemsize


def _take_key_stats(stats: KeyStats, indices: np.ndarray) -> KeyStats:
    return {name: values[indices] for name, values in stats.items()}


def _serialised_schema(group_column: str, fields: Iterable[str]) -> str:
    return ", ".join([f"{group_column} int", *(f"{name} binary" for name in fields)])
