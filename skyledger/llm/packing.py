"""Pack documents into training sequences using best-fit bin packing with duplicate and source constraints.

A document is split only if it is longer than a sequence (Ding et al., 2024). The pieces are hash-partitioned into
groups of a few thousand (the ``lane`` column), so every group has the corpus's distribution of sizes, sources and
duplicates regardless of skew. Each group is packed independently, with negligible waste compared to global packing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import select_texts, text_or_empty
from skyledger.llm.scratch import get_shuffle_partitions, materialise
from skyledger.llm.text import iter_chunks, split_on_whitespace
from skyledger.settings import require_positive

PIECES_PER_GROUP = 4096

_BINS_PER_GROUP = 2**24
_PACKED_SCHEMA = "doc_id long, source string, token_start long, n_tokens long, bin_id long, bin_offset long, bin_tokens long"


class Piece(NamedTuple):
    """An item to pack. Source and cluster ids are zero-based within a packing group; None never conflicts."""

    size: int
    source: int | None
    cluster: int | None


@dataclass
class _Bin:
    # Bitmap with one slot for each piece a source may add to the bin. Slots are filled from the lowest bit up.
    sources: int = 0
    clusters: int = 0


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the whitespace-separated words in each text."""
    return np.diff(split_on_whitespace(texts).bounds)


def select_texts_with_clusters(
    docs: DataFrame, cluster: Column | None = None
) -> DataFrame:
    """Select ``doc_id, text, source, cluster``. ``cluster`` defaults to a text hash, which groups exact duplicates."""
    cluster = F.xxhash64(text_or_empty()) if cluster is None else cluster
    return select_texts(
        docs,
        F.col("source").cast("string").alias("source"),
        cluster.cast("long").alias("cluster"),
    )


def build_packing_items(
    docs: DataFrame,
    cluster: Column | None = None,
    count_tokens: Callable[[pa.Array], Sequence[int]] = count_words,
) -> DataFrame:
    """Build the input for :func:`pack` from documents with a ``source`` column.

    ``cluster`` is an integer column, such as the component id from a similarity join; by default, exact duplicates
    form the clusters. ``count_tokens`` runs on the executors, on one batch of texts at a time.
    """
    texts_df = select_texts_with_clusters(docs, cluster)

    def add_token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            counts = pa.array(count_tokens(chunk["text"]), pa.int64())
            yield chunk.drop_columns("text").append_column("n_tokens", counts)

    return texts_df.mapInArrow(
        add_token_counts, "doc_id long, source string, cluster long, n_tokens long"
    )


def pack(
    items: DataFrame,
    capacity: int = 1024,
    per_source: int | None = 1,
    lane_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a bin.

    Returns one row per piece: ``doc_id, source, token_start, n_tokens, bin_id, bin_offset, bin_tokens``.

    ``items`` has ``doc_id``, ``source``, ``cluster`` and ``n_tokens`` from any tokenizer. A bin holds at most
    ``capacity`` tokens, one piece per cluster, and ``per_source`` pieces per source (None for no limit). Pieces that
    are large or have many conflicts are placed first, with ties broken by ``doc_id``. Each goes into the fullest
    eligible bin, or the oldest on a tie. ``bin_tokens`` is the final token count of the piece's bin. ``lane_pieces``
    is the target number of pieces per packing group.

    A null source or cluster never conflicts. A document with a zero or null token count yields one empty piece with a
    null bin. Rows are deduplicated by ``doc_id``, keeping the longest.

    Documents are never truncated, and extra columns are ignored regardless of their names. Empty input returns no
    rows.
    """
    require_positive("the capacity", capacity)
    require_positive("the size of a lane", lane_pieces)
    if per_source is not None:
        require_positive("the number of pieces per source", per_source)
    longest_expr = "max(struct(greatest(bigint(n_tokens), 0L) AS total, string(source) AS source, cluster)) AS item"
    pieces_df = materialise(
        items.filter("doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.expr(longest_expr))
        .select("doc_id", "item.*")
        .withColumn(
            "token_start",
            F.expr(f"explode(sequence(0L, greatest(total - 1, 0L), {int(capacity)}L))"),
        )
        .withColumn("n_tokens", F.least(F.expr("total - token_start"), F.lit(capacity)))
        .drop("total")
    )
    non_empty_df = pieces_df.filter("n_tokens > 0")
    num_groups = max(1, math.ceil(non_empty_df.count() / lane_pieces))
    packed_df = (
        non_empty_df.withColumn(
            "lane", F.expr(f"pmod(xxhash64(doc_id, token_start), {num_groups})")
        )
        .repartition(get_shuffle_partitions(items.sparkSession), "lane")
        .groupBy("lane")
        .applyInArrow(
            lambda group: _pack_group(group, capacity, per_source), _PACKED_SCHEMA
        )
    )
    return packed_df.unionByName(
        pieces_df.filter("n_tokens = 0").drop("cluster"), allowMissingColumns=True
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, per_source: int | None
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and the offset within that bin for each piece, in input order.

    Open bins are sorted by remaining capacity. The search starts at the tightest fit and skips bins whose source or
    cluster bitmap shows a conflict.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source, cluster in pieces:
        first_slot_bit = (
            1 << source * per_source if per_source and source is not None else 0
        )
        last_slot_bit = first_slot_bit and first_slot_bit << per_source - 1
        cluster_bit = 0 if cluster is None else 1 << cluster
        for index in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            candidate = bins[open_bins[index][1]]
            if not (
                candidate.sources & last_slot_bit or candidate.clusters & cluster_bit
            ):
                remaining, bin_id = open_bins.pop(index)
                break
        else:
            remaining, bin_id = capacity, len(bins)
            bins.append(_Bin())
        # The addition carries through the source's occupied slots and sets the first free one.
        bins[bin_id].sources |= bins[bin_id].sources + first_slot_bit
        bins[bin_id].clusters |= cluster_bit
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
        yield bin_id, capacity - remaining


def _pack_group(group: pa.Table, capacity: int, per_source: int | None) -> pa.Table:
    # Sorting by size alone would place a dominant source's small pieces last, when every bin already has that source.
    conflict_rates = _relative_frequencies(group["cluster"]) + _relative_frequencies(
        group["source"]
    ) / (per_source or math.inf)
    group = group.append_column(
        "difficulty", pa.array(group["n_tokens"].to_numpy() / capacity + conflict_rates)
    )
    group = group.sort_by(
        [
            ("difficulty", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
    )
    sizes = group["n_tokens"].to_numpy()
    codes = (
        group[name].combine_chunks().dictionary_encode().indices.to_pylist()
        for name in ("source", "cluster")
    )
    bin_ids, offsets = np.array(
        list(pack_best_fit(map(Piece, sizes.tolist(), *codes), capacity, per_source))
    ).T
    return pa.table(
        {
            **{
                name: group[name]
                for name in ("doc_id", "source", "token_start", "n_tokens")
            },
            "bin_id": group["lane"][0].as_py() * _BINS_PER_GROUP + bin_ids,
            "bin_offset": offsets,
            "bin_tokens": np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids],
        }
    )


def _relative_frequencies(column: pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    counts = Counter(value for value in values if value is not None)
    return np.array([counts[value] for value in values]) / len(values)
