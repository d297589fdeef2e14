"""A linear-chain conditional random field (CRF) that labels words using character features and adjacent labels."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.text import Texts, hash_ranges, hash_pairs

FEATURE_BITS = 17
NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (3, 4)

_LEARNING_RATE = 0.1
_BLOCK_WORDS = 32
_CONVERGENCE_TOLERANCE = 1e-7


class Features(NamedTuple):
    """Hashed features of a list of words."""

    # One row per n-gram length and one column per character; word n spans columns bounds[n]:bounds[n + 1].
    ngrams: np.ndarray
    bounds: np.ndarray
    # Word-level features: one column per word, with rows for its prefixes, suffixes, full form and lexicon id.
    wholes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lexicon_ids: np.ndarray) -> Features:
        """Extract features from lowercase words and their lexicon ids."""
        data, byte_bounds = Texts.of(pc.binary_join_element_wise("^", words, "$", ""))
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        bounds = np.searchsorted(char_offsets, byte_bounds)
        starts = bounds[:-1]
        ends = bounds[1:]
        positions = np.arange(len(char_offsets) - 1)

        def hash_spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return hash_ranges(
                data, char_offsets[start], char_offsets[end] - char_offsets[start]
            )

        word_ends = np.repeat(ends, np.diff(bounds))
        ngrams = [
            hash_spans(positions, np.minimum(positions + length, word_ends))
            for length in NGRAM_LENGTHS
        ]
        prefixes = [
            hash_spans(starts, np.minimum(starts + 1 + length, ends))
            for length in AFFIX_LENGTHS
        ]
        suffixes = [
            hash_spans(np.maximum(ends - 1 - length, starts), ends)
            for length in AFFIX_LENGTHS
        ]
        word_feats = [
            *prefixes,
            *suffixes,
            hash_spans(starts, ends),
            hash_pairs(lexicon_ids, 1),
        ]
        ngrams, word_feats = (
            (np.stack(rows) >> (64 - FEATURE_BITS)).view(np.int64)
            for rows in (ngrams, word_feats)
        )
        return cls(ngrams, bounds, word_feats)


class SequenceBatch(NamedTuple):
    """Concatenated word sequences: vocabulary features, each word's vocabulary index, and sequence start flags."""

    features: Features
    codes: np.ndarray
    is_start: np.ndarray


@dataclass
class LinearChainCRF:
    """A CRF with emission weights (feature by label) and transition weights (label by next label)."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def blank(cls, n_labels: int) -> LinearChainCRF:
        """Create a model with all weights initialised to zero."""
        return cls(
            np.zeros((2**FEATURE_BITS, n_labels), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
        )

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each word's marginal label probabilities, given its whole sequence."""
        forward, potentials, backward = self._messages(batch)
        return _normalise_rows(forward * potentials * backward)

    def gradient(self, batch: SequenceBatch, labels: np.ndarray) -> LinearChainCRF:
        """Compute the gradient of the labels' log-likelihood: observed minus expected counts."""
        forward, potentials, backward = self._messages(batch)
        observed = np.eye(len(self.transitions), dtype=np.float32)[labels]
        non_start_indices = np.flatnonzero(~batch.is_start)
        left = (forward * potentials)[non_start_indices - 1]
        right = (potentials * backward)[non_start_indices]
        exp_transitions = np.exp(self.transitions)
        expected = exp_transitions * (
            (left / ((left @ exp_transitions) * right).sum(axis=1, keepdims=True)).T
            @ right
        )

        ngrams, bounds, word_feats = batch.features
        word_errors = _sums(
            batch.codes,
            observed - _normalise_rows(forward * potentials * backward),
            len(bounds) - 1,
        )
        char_errors = np.repeat(word_errors, np.diff(bounds), axis=0)
        errors = np.concatenate(
            [char_errors] * len(ngrams) + [word_errors] * len(word_feats)
        )
        return LinearChainCRF(
            _sums(np.append(ngrams, word_feats), errors, len(self.emissions)),
            observed[non_start_indices - 1].T @ observed[non_start_indices] - expected,
        )

    def ascend(self, gradient: LinearChainCRF, accumulator: LinearChainCRF) -> None:
        """Apply one AdaGrad ascent step in place. ``accumulator`` holds the running sum of squared gradients."""
        for name, weights in vars(self).items():
            grad = getattr(gradient, name)
            sum_squares = getattr(accumulator, name)
            sum_squares += grad * grad
            weights += _LEARNING_RATE * grad / np.sqrt(sum_squares + 1)

    def _messages(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ngrams, bounds, word_feats = batch.features
        scores = np.add.reduceat(
            self.emissions.take(ngrams, axis=0).sum(axis=0), bounds[:-1]
        )
        scores += self.emissions.take(word_feats, axis=0).sum(axis=0)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
            batch.codes, axis=0
        )
        exp_transitions = np.exp(self.transitions)
        backward = compute_forward_messages(
            potentials[::-1], exp_transitions.T, np.roll(batch.is_start, -1)[::-1]
        )[::-1]
        return (
            compute_forward_messages(potentials, exp_transitions, batch.is_start),
            potentials,
            backward,
        )


def compute_forward_messages(
    potentials: np.ndarray, exp_transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Run the forward recursion, returning each word's label distribution given the preceding words in its sequence.

    The recursion is vectorised across blocks of words, each starting from an estimate of its incoming message. A block
    is recomputed whenever that message changes. The influence of earlier words decays quickly, so a text of any length
    converges in a few short sweeps.
    """
    count, n_labels = potentials.shape
    padding = -count % _BLOCK_WORDS
    potentials = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1).reshape(
        -1, _BLOCK_WORDS, n_labels
    )
    is_start = np.pad(is_start, (0, padding)).reshape(-1, _BLOCK_WORDS)
    messages = np.empty_like(potentials)
    incoming = np.full((len(potentials) + 1, n_labels), 1 / n_labels, potentials.dtype)
    stale_blocks = np.arange(len(potentials))
    while len(stale_blocks):
        message = incoming[stale_blocks].T.copy()
        start_mask = is_start[stale_blocks].T.copy()
        buffer = potentials[stale_blocks].transpose(1, 2, 0).copy()
        for position in range(_BLOCK_WORDS):
            np.copyto(message, 1 / n_labels, where=start_mask[position])
            next_message = exp_transitions.T @ (message * buffer[position])
            buffer[position], message = message, next_message / next_message.sum(axis=0)
        messages[stale_blocks] = buffer.transpose(2, 0, 1)
        has_changed = (
            np.abs(message - incoming[stale_blocks + 1].T).max(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        incoming[stale_blocks + 1] = message.T
        stale_blocks = (
            stale_blocks[has_changed & (stale_blocks + 1 < len(potentials))] + 1
        )
    return messages.reshape(-1, n_labels)[:count]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))


def _sums(group_ids: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, count) for column in rows.T],
        axis=1,
        dtype=np.float32,
    )
