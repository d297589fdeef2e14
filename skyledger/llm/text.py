"""Words and hashes of a whole column of texts at once, for the operators that run NumPy in their tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Tasks work through their texts in chunks of about this size, which bounds their memory and suits the CPU cache.
CHUNK_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# The multipliers of the SplitMix64 finaliser, and 2 ** 64 divided by the golden ratio.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """UTF-8 texts laid end to end; text n is ``data[bounds[n]:bounds[n + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """A view of a string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )


class Words(NamedTuple):
    """Byte ranges of ``data``; the words of text n are those from ``bounds[n]`` to ``bounds[n + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return owners(np.diff(self.bounds))

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words as strings, and each word's place among them."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(edges) - 1, 2)
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


class RollingHash:
    """Karp-Rabin hashes of any stretches of a sequence of word hashes, each in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = sizes_to_offsets(hashes * _powers(_GOLDEN_RATIO_64, len(hashes)))
        self._inverse_powers = _powers(pow(_GOLDEN_RATIO_64, -1, 2**64), len(hashes))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Equal stretches hash alike wherever they start."""
        return mix_bits(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in non-empty batches that hold about ``CHUNK_BYTES`` of ``text``."""
    for batch in batches:
        if batch.num_rows:
            for first, last in pairwise(
                run_bounds(Texts.of(batch["text"]).bounds[:-1] // CHUNK_BYTES)
            ):
                yield batch.slice(first, last - first)


def split_on_whitespace(column: pa.Array) -> Words:
    """The runs of anything but ASCII white space."""
    texts = Texts.of(column)
    return _words_from_mask(
        texts, (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
    )


def split_by_category(column: pa.Array, categories: str) -> Words:
    """The runs of characters from these major Unicode categories, such as L for letters and N for digits."""
    texts = Texts.of(column)

    def is_wanted(code: int) -> bool:
        return (
            unicodedata.category(
                code.to_bytes(4, "little").decode(errors="replace")[0]
            )[0]
            in categories
        )

    inside = np.array([byte < 0x80 and is_wanted(byte) for byte in range(256)]).take(
        texts.data
    )
    leads = np.flatnonzero(texts.data >= 0xC0)
    widths = 2 + (texts.data[leads] >= 0xE0) + (texts.data[leads] >= 0xF0)
    codes, which = np.unique(
        uint64_windows(texts.data)[leads] & _LOW_BYTE_MASKS[widths], return_inverse=True
    )
    wanted = np.array([is_wanted(code) for code in codes.tolist()], bool)[which]
    inside[concat_ranges(leads[wanted], widths[wanted])] = True
    return _words_from_mask(texts, inside)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each range of bytes, read eight at a time."""
    view = uint64_windows(data)
    hashes = mix_bits(
        view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    which = np.repeat(long, more)
    skipped = 8 * concat_ranges(np.ones_like(more), more)
    pieces = (
        view[starts[which] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[which] - skipped, 8)]
    )
    np.add.at(hashes, which, hash_pairs(mix_bits(pieces), skipped))
    return mix_bits(hashes)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes that start there as one number; zeros follow the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, so that every bit of the result depends on all bits of the value."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A hash of each ordered pair of integers."""
    return mix_bits(
        first.astype(np.uint64, copy=False) * _GOLDEN_RATIO_64
        + np.asarray(second).astype(np.uint64, copy=False)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Zero and the running sums: where each of several pieces starts, and where the last ends."""
    sums = np.cumsum(sizes)
    return np.concatenate([np.zeros(1, sums.dtype), sums])


def owners(sizes: np.ndarray) -> np.ndarray:
    """For pieces of these sizes laid end to end, the piece of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last ends."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def _words_from_mask(texts: Texts, inside: np.ndarray) -> Words:
    continues = np.zeros(len(inside) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[texts.bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    ends = np.flatnonzero(inside & ~continues[1:]) + 1
    return Words(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
