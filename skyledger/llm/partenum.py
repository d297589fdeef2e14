"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

A Jaccard threshold bounds the Hamming distance between two sets in the same size band. The number of partitions of the
element domain is more than half that bound, so a similar pair differs by at most one element in some partition. Each
partition is split further into parts, and every leave-one-out subset of parts is hashed into a signature. The subset
that omits the differing element is identical for both sets.

The scheme uses slightly more partitions than this guarantee requires. A set can therefore skip its most frequent
signatures, which come from empty subsets and boilerplate, without introducing false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from skyledger.llm.text import hash_pairs

PARTS_PER_PARTITION = 3

_MIN_BAND_SIZE = 16
_EXTRA_PARTITION_RATIO = 0.3
_EXTRA_PARTITIONS = 8


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for one Jaccard threshold. A size band is identified by its maximum set size."""

    threshold: Fraction

    def bands(self, size: int) -> set[int]:
        """Return the bands of this set and its smallest possible match, since pairs join in the smaller set's band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return {self._band(size), self._band(-(-size * numerator // denominator))}

    def signatures(self, elements: np.ndarray, band: int) -> np.ndarray:
        """Compute the signatures of a set of 64-bit hashes: one row per partition, one column per omitted part."""
        min_partitions = self._distance(band, band) // 2 + 1
        num_partitions = (
            math.ceil(min_partitions * (1 + _EXTRA_PARTITION_RATIO)) + _EXTRA_PARTITIONS
        )
        part_sums = np.zeros(num_partitions * PARTS_PER_PARTITION, np.uint64)
        np.add.at(
            part_sums,
            ((elements >> 32) * len(part_sums) >> 32).view(np.int64),
            elements,
        )
        part_ids = np.arange(len(part_sums)) + (band << 32)
        part_sums = part_sums.reshape(PARTS_PER_PARTITION, num_partitions)
        return hash_pairs(
            part_sums.sum(axis=0) - part_sums, part_ids.reshape(part_sums.shape)
        ).T

    def meeting_points(
        self, signatures: np.ndarray, frequencies: np.ndarray, size: int, band: int
    ) -> np.ndarray:
        """Select the signatures to use as join keys by prefix filtering, given the number of sets that have each.

        One mismatched signature in a partition implies at least one differing element, and a mismatch on all of them
        implies two. Signatures are selected rarest first, until mismatching them all would exceed the maximum
        distance. Both sets of a similar pair therefore select their rarest shared signature. Signatures unique to
        this set are dropped.
        """
        max_distance = self._distance(size, band)
        unique_counts = (frequencies == 1).sum(axis=1)
        if (
            np.count_nonzero(unique_counts)
            + np.count_nonzero(unique_counts == PARTS_PER_PARTITION)
            > max_distance
        ):
            return signatures[:0, 0]
        ranks = np.argsort(
            np.lexsort((signatures.ravel(), frequencies.ravel()))
        ).reshape(signatures.shape)
        cutoff_ranks = np.sort(np.concatenate([ranks.min(axis=1), ranks.max(axis=1)]))
        return signatures[(ranks <= cutoff_ranks[max_distance]) & (frequencies > 1)]

    def are_similar(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Check whether each pair meets the Jaccard threshold, using exact integer arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (summed_sizes - overlap) * self.threshold.numerator
        )

    def _distance(self, size: int, band: int) -> int:
        """Return the maximum Hamming distance between a set of this size and a match in the given band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = size * denominator // numerator if size <= band else band
        return (
            (size + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def _band(self, size: int) -> int:
        band = _MIN_BAND_SIZE
        growth_factor = max(1.5, float(self.threshold) ** -2)
        while band < size:
            band = math.ceil(band * growth_factor)
        return band
