"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement (Holt and McMillan, 2014).

Each shard is treated as a cyclic string, so it needs no sentinel and may contain any bytes. Rotations are compared on
their first ``depth`` bytes only, which is sufficient to find repeats of that length.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Interleave(NamedTuple):
    """The merged sort order of the rotations of several shards."""

    # Source shard index of each merged row.
    shards: np.ndarray
    # Longest common prefix (LCP) of each row with the previous row, in bytes, capped at the depth.
    common_prefixes: np.ndarray


def transform(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT and suffix array (the start offset of each sorted rotation)."""
    index_bits = max(8, len(data).bit_length())
    indices = np.arange(len(data), dtype=np.uint64)
    ranks = data.astype(np.uint64)
    rank_bits = 8
    rank_depth = 1
    while True:
        # Pack the ranks of consecutive substrings above the index bits, so each pass is a plain integer sort.
        keys, key_depth = ranks, rank_depth
        for _ in range((64 - index_bits) // rank_bits - 1):
            offset = min(key_depth, depth - rank_depth)
            keys = keys << rank_bits | np.roll(ranks, -offset)
            key_depth = offset + rank_depth
        if key_depth == rank_depth < depth:
            raise ValueError(f"A shard of {len(data)} bytes is too large to sort.")
        keys = np.sort(keys << index_bits | indices)
        suffix_array = (keys & (2**index_bits - 1)).view(np.int64)
        if key_depth == depth:
            return data[suffix_array - 1], suffix_array
        keys >>= index_bits
        ranks[suffix_array] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        rank_bits, rank_depth = index_bits, key_depth


def merge(transforms: Sequence[np.ndarray], depth: int) -> Interleave:
    """Merge BWTs using only their symbols, without comparing or sorting suffixes.

    If the interleave is sorted on the first h bytes, a stable sort by the k bytes preceding each row extends the order
    to h + k bytes. The LCP of two adjacent rows is derived from the first refinement pass in which they differ.
    """
    sizes = [len(shard) for shard in transforms]
    index_bits = sum(sizes).bit_length()
    indices = np.arange(sum(sizes), dtype=np.uint64)
    stride = max(k for k in range(1, (64 - index_bits) // 8 + 1) if depth % k == 0)
    preceding = np.concatenate(
        [_preceding_bytes(shard, stride) for shard in transforms]
    )
    shards = np.repeat(
        np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
    )
    # The trailing bytes of each row's sorted prefix, and their XOR with the previous row's at the first mismatch.
    tails = None
    mismatch_bits = np.zeros(len(indices) - 1, np.uint64)
    passes_to_mismatch = np.zeros(len(mismatch_bits), np.uint16)
    for _ in range(depth // stride):
        keys = np.sort(apply_interleave(preceding, shards) << index_bits | indices)
        permutation = (keys & (2**index_bits - 1)).view(np.int64)
        shards = shards.take(permutation)
        tails = keys >> index_bits if tails is None else tails.take(permutation)
        is_tied = mismatch_bits == 0
        passes_to_mismatch += is_tied
        mismatch_bits |= (tails[1:] ^ tails[:-1]) * is_tied
    bytes_from_mismatch = np.searchsorted(
        256 ** np.arange(stride, dtype=np.uint64), mismatch_bits, side="right"
    )
    return Interleave(
        shards, np.append(0, passes_to_mismatch * stride - bytes_from_mismatch)
    )


def apply_interleave(values: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """Reorder concatenated per-shard values into interleave order."""
    merged = np.empty_like(values)
    merged[np.argsort(shards, kind="stable")] = values
    return merged


def _preceding_bytes(symbols: np.ndarray, count: int) -> np.ndarray:
    """Pack the ``count`` bytes preceding each BWT row into an integer, using the last-to-first (LF) mapping."""
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    preceding = symbols.astype(np.uint64)
    for _ in range(count - 1):
        preceding = preceding[lf_mapping] << 8 | symbols
    return preceding
