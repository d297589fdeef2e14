"""Remove substrings that also occur in an earlier document, by merging Burrows-Wheeler transforms (BWTs).

A single corpus-wide merge would shuffle the whole corpus once per byte of the match length. Instead, windows of that
length are partitioned by content so that identical windows are co-located, and each group is merged within one task:

1. A window's *anchor* (its minimizer) is the minimum hash of its byte n-grams. Identical windows have the same anchor,
   so a window whose anchor appears in no other document cannot be a duplicate.
2. The remaining windows are grouped by the position of their anchor's first occurrence. This keeps a copied passage
   contiguous and in the same group as its original.
3. A group's segments are split into shards, each with its own BWT. Merging them gives longest common prefix (LCP)
   lengths, which define intervals of identical windows. In each interval, all windows except those with the smallest
   document id are duplicates.
4. Very frequent anchors are salted across several groups to limit skew. The first occurrences within each group are
   then compared across groups.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import bwt
from skyledger.llm.corpus import deduplicate_by_id
from skyledger.llm.shards import (
    SHARD_BYTES,
    Sharding,
    KeyStats,
    find_keys,
    read_key_stats,
    key_stats_schema,
)
from skyledger.llm.text import (
    Texts,
    mix_bits,
    uint64_windows,
    sizes_to_offsets,
    hash_pairs,
    concat_ranges,
    run_bounds,
)
from skyledger.settings import require_between

# An anchor is salted when the total size of its windows exceeds this threshold.
ANCHOR_BYTES = 2**18

_KEY_STATS_FIELDS = ("key", "holders", "weight", "place")
_GROUPS_PER_SHARD = 16
# Position bucket size, and buckets per batch. Heavily duplicated passages are assigned to groups one bucket at a time,
# and passages with few copies one batch at a time.
_PLACE_BYTES = 2**8
_JOINED_PLACES = 4
_SCAN_BYTES = 2**15
_TRANSFORM_BYTES = 2**14


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with their document row index and shard byte offsets."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    *,
    shard_bytes: int = SHARD_BYTES,
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` per document: the maximal removed byte ranges and the remaining bytes.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs in a document
    with a smaller id. Substrings never cross document boundaries and are matched against the original input;
    duplicates within a document are kept. A removal may split a multi-byte character, so ``kept`` is binary. Nothing
    is removed from null, empty or short texts.

    Rows are deduplicated by id, keeping the text with the highest hash. ``shard_bytes`` and ``anchor_bytes`` bound
    task memory and do not affect the result.

    Texts are never truncated, and other columns are ignored regardless of name. Empty input returns no rows.
    """
    require_between("the match length", length, 1, _TRANSFORM_BYTES)
    texts = deduplicate_by_id(docs)
    sharding = Sharding.of(
        docs.sparkSession,
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0,
        shard_bytes,
    )
    # All three passes over the shards belong to one query plan, so they reuse the same shuffle of the texts.
    shards = sharding.grouped(sharding.dealt(texts))
    anchor_stats = shards.applyInArrow(
        lambda key, shard: sharding.report(
            key[0].as_py(),
            _compute_anchor_stats(_read_sorted_documents(shard)[1], length, sharding),
        ),
        key_stats_schema(_KEY_STATS_FIELDS),
    )
    segments = shards.cogroup(
        sharding.grouped(sharding.shared_keys(anchor_stats))
    ).applyInArrow(
        lambda shard, stats: _extract_candidate_segments(
            shard,
            read_key_stats(stats, _KEY_STATS_FIELDS),
            length,
            sharding,
            anchor_bytes,
        ),
        "merge_group int, salted boolean, doc_id long, start long, piece binary",
    )
    candidate_spans = sharding.grouped(segments, "merge_group").applyInArrow(
        lambda group: _find_group_duplicates(group, length),
        "doc_id long, start long, end long, undecided binary",
    )
    # Only undecided windows are compared across documents here, with at most one document per salt.
    content_window = Window.partitionBy(
        "undecided", F.expr("IF(undecided IS NULL, doc_id, NULL)")
    )
    duplicate_spans = (
        candidate_spans.withColumn("first_id", F.min("doc_id").over(content_window))
        .filter("undecided IS NULL OR doc_id > first_id")
        .select("doc_id", "start", "end")
    )
    return shards.cogroup(
        sharding.grouped(sharding.dealt(duplicate_spans))
    ).applyInArrow(
        lambda shard, spans: _remove_spans(shard, spans),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _read_sorted_documents(shard: pa.Table) -> tuple[np.ndarray, Texts]:
    """Return a shard's document ids and texts, sorted by ascending id."""
    ids = shard["doc_id"].to_numpy()
    order = np.argsort(ids)
    return ids[order], Texts.of(shard["text"].take(order).combine_chunks())


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum n-gram hash of each window, where n is about half the window length."""
    ngram_size = length // 16 * 8 or min(length, 8)
    view = uint64_windows(data)
    num_ngrams = len(data) - ngram_size + 1
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes = hash_pairs(
            hashes, view[offset : offset + num_ngrams] << 8 * max(0, 8 - ngram_size)
        )
    covered = 1
    ngrams_per_window = length - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_anchor_runs(texts: Texts, length: int, sharding: Sharding) -> _AnchorRuns:
    num_windows = max(0, len(texts.data) - length + 1)
    starts, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for offset in range(0, num_windows, _SCAN_BYTES):
        min_hashes = _window_anchors(
            texts.data[offset : offset + _SCAN_BYTES + length - 1], length
        )
        is_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        is_start[
            texts.bounds[
                slice(
                    *np.searchsorted(texts.bounds, [offset, offset + len(min_hashes)])
                )
            ]
            - offset
        ] = True
        starts.append(np.flatnonzero(is_start) + offset)
        anchors.append(mix_bits(min_hashes[starts[-1] - offset]))
    starts, anchors = np.concatenate(starts), sharding.short_keys(
        np.concatenate(anchors)
    )
    rows = np.searchsorted(texts.bounds, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts, num_windows)[1:], texts.bounds[rows + 1] - length + 1
    )
    return _AnchorRuns(
        *(column[starts < stops] for column in (rows, starts, stops, anchors))
    )


def _compute_anchor_stats(texts: Texts, length: int, sharding: Sharding) -> KeyStats:
    runs = _find_anchor_runs(texts, length, sharding)
    order = np.argsort(runs.anchors)
    rows, starts, stops, anchors = (column[order] for column in runs)
    group_starts = run_bounds(anchors)[:-1]
    return {
        "key": anchors[group_starts],
        # Capped at 2: we only need to know whether more than one document contains the anchor.
        "holders": 1
        + (
            np.minimum.reduceat(rows, group_starts)
            < np.maximum.reduceat(rows, group_starts)
        ),
        "weight": np.add.reduceat(1 + (stops - starts) // length, group_starts),
        "place": np.minimum.reduceat(starts, group_starts) // _PLACE_BYTES,
    }


def _extract_candidate_segments(
    shard: pa.Table, stats: KeyStats, length: int, sharding: Sharding, anchor_bytes: int
) -> pa.Table:
    """Extract contiguous text segments whose windows have shared anchors and map to the same merge group."""
    ids, texts = _read_sorted_documents(shard)
    runs = _find_anchor_runs(texts, length, sharding)
    is_shared, key_indices = find_keys(stats["key"], runs.anchors)
    rows, starts, stops, _ = (column[is_shared] for column in runs)
    load_factors = stats["weight"][key_indices] * length / anchor_bytes
    buckets = stats["place"][key_indices]
    buckets -= np.where(load_factors * _JOINED_PLACES <= 1, buckets % _JOINED_PLACES, 0)
    # Round up to a power of two so that anchors of one passage, whose weights differ slightly, get the same salts.
    num_salts = 2 ** np.ceil(np.log2(np.maximum(load_factors, 1))).astype(np.uint64)
    groups = hash_pairs(buckets, mix_bits(ids)[rows] % num_salts) % (
        sharding.shards * _GROUPS_PER_SHARD
    )
    cumulative_gaps = starts - sizes_to_offsets(stops - starts)[:-1]
    bounds = run_bounds(
        groups, num_salts > 1, rows, cumulative_gaps, starts // _SCAN_BYTES
    )
    first_runs = bounds[:-1]
    ends = stops[bounds[1:] - 1] + length - 1
    return pa.table(
        {
            "merge_group": groups[first_runs].astype(np.int32),
            "salted": num_salts[first_runs] > 1,
            "doc_id": ids[rows[first_runs]],
            "start": starts[first_runs] - texts.bounds[rows[first_runs]],
            "piece": _slice_bytes(texts.data, starts[first_runs], ends),
        }
    )


def _find_group_duplicates(group: pa.Table, length: int) -> pa.Table:
    """Return a group's duplicate spans, plus the ``undecided`` salted windows that need a cross-group comparison."""
    group = group.sort_by("doc_id")
    data, bounds = Texts.of(group["piece"].combine_chunks())
    ids = group["doc_id"].to_numpy()
    sizes = np.diff(bounds)
    # Rank each position by the index of its document's first segment. Windows that overrun their segment rank last.
    doc_ranks = np.repeat(np.searchsorted(ids, ids).astype(np.int32), sizes)
    doc_ranks[concat_ranges(bounds[1:] - length + 1, np.full(len(ids), length - 1))] = (
        len(ids)
    )
    is_full_window = doc_ranks < len(ids)
    shard_bounds = bounds[run_bounds(bounds[:-1] // _TRANSFORM_BYTES)]
    is_duplicate = is_full_window & _flag_duplicate_windows(
        data, shard_bounds, doc_ranks, length
    )

    def to_document_spans(
        starts: np.ndarray, ends: np.ndarray, undecided: pa.Array
    ) -> pa.Table:
        segment_indices = np.searchsorted(bounds, starts, side="right") - 1
        shifts = group["start"].to_numpy()[segment_indices] - bounds[segment_indices]
        return pa.table(
            {
                "doc_id": ids[segment_indices],
                "start": starts + shifts,
                "end": ends + shifts,
                "undecided": undecided,
            }
        )

    edges = np.union1d(run_bounds(is_duplicate), bounds)
    starts, stops = (
        offsets[is_duplicate[edges[:-1]]] for offsets in (edges[:-1], edges[1:])
    )
    undecided_starts = np.flatnonzero(
        is_full_window & ~is_duplicate & np.repeat(group["salted"].to_numpy(), sizes)
    )
    return pa.concat_tables(
        [
            to_document_spans(
                starts, stops + length - 1, pa.nulls(len(starts), pa.binary())
            ),
            to_document_spans(
                undecided_starts,
                undecided_starts + length,
                _slice_bytes(data, undecided_starts, undecided_starts + length),
            ),
        ]
    )


def _flag_duplicate_windows(
    data: np.ndarray, shard_bounds: np.ndarray, doc_ranks: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the start positions whose window also occurs in an earlier document."""
    transforms, suffix_arrays = zip(
        *(
            bwt.transform(data[start:end], length)
            for start, end in pairwise(shard_bounds)
        )
    )
    interleave = bwt.merge(transforms, length)
    positions = np.concatenate(
        [starts + offset for starts, offset in zip(suffix_arrays, shard_bounds)]
    )
    positions = bwt.apply_interleave(positions, interleave.shards)
    interval_starts = np.flatnonzero(interleave.common_prefixes < length)
    min_ranks = np.empty_like(doc_ranks)
    sizes = np.diff(interval_starts, append=len(data))
    min_ranks[positions] = np.repeat(
        np.minimum.reduceat(doc_ranks[positions], interval_starts), sizes
    )
    return doc_ranks > min_ranks


def _remove_spans(shard: pa.Table, duplicate_spans: pa.Table) -> pa.Table:
    ids, texts = _read_sorted_documents(shard)
    rows = np.searchsorted(ids, duplicate_spans["doc_id"].to_numpy())
    starts, ends = (
        texts.bounds[rows] + duplicate_spans[column].to_numpy()
        for column in ("start", "end")
    )
    order = np.argsort(starts)
    rows, starts, max_ends = (
        rows[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    bounds = run_bounds(rows, np.cumsum(starts > np.append(0, max_ends)[:-1]))
    rows, starts, ends = (
        rows[bounds[:-1]],
        starts[bounds[:-1]],
        max_ends[bounds[1:] - 1],
    )

    span_bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - texts.bounds[rows], ends - texts.bounds[rows]], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    retained_bytes = texts.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    retained_bounds = texts.bounds - sizes_to_offsets(ends - starts)[span_bounds]
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": np.diff(texts.bounds),
            "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            "kept": _slice_bytes(
                retained_bytes, retained_bounds[:-1], retained_bounds[1:]
            ),
        }
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
