"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from skyledger.llm.text import RollingHash, sizes_to_offsets


class Tile(NamedTuple):
    """A contiguous span of words shared by a test item and a text."""

    item_start: int
    text_start: int
    length: int


class _TiledSequence:
    """A word sequence's rolling hash and a mask of the words already covered by tiles."""

    def __init__(self, words: np.ndarray) -> None:
        self.hashes = RollingHash(words)
        self.marked = np.zeros(len(words), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        cumulative_marks = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self.hashes.of(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        # Earlier tiles are at least as long as this window, so any overlap must cover one of its endpoints.
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest match that is unmarked in both sequences, down to ``min_match`` words.

    Ties are broken by earliest start in the item, then by earliest start in the text.
    """
    item_seq = _TiledSequence(item)
    text_seq = _TiledSequence(text)
    tiles = []

    def has_no_match(length: int) -> bool:
        return not np.isin(
            text_seq.free_windows(length)[1], item_seq.free_windows(length)[1]
        ).any()

    lengths = range(min_match, min(len(item), len(text)) + 1)
    while num_matching := bisect_left(lengths, True, key=has_no_match):
        length, lengths = lengths[num_matching - 1], lengths[: num_matching - 1]
        text_starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(
            *(column.tolist() for column in text_seq.free_windows(length))
        ):
            text_starts_by_hash[window_hash].append(start)
        for start, window_hash in zip(
            *(column.tolist() for column in item_seq.free_windows(length))
        ):
            if not item_seq.is_free(start, length):
                continue
            candidates = text_starts_by_hash[window_hash]
            item_window = item[start : start + length]
            while candidates and not text_seq.is_free(candidates[0], length):
                candidates.popleft()
            for text_start in candidates:
                if text_seq.is_free(text_start, length) and np.array_equal(
                    text[text_start : text_start + length], item_window
                ):
                    item_seq.marked[start : start + length] = text_seq.marked[
                        text_start : text_start + length
                    ] = True
                    tiles.append(Tile(start, text_start, length))
                    break
    return tiles
