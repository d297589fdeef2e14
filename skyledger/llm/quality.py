"""Select documents that resemble a target set using importance resampling (Xie et al., 2023).

Two generative bag-of-hashed-n-grams models are fitted in a single scan: one on the target documents and one on the
whole corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.

The features are word n-grams, which capture topic and language, and word-shape n-grams, which capture capitalisation,
punctuation and repetition and so detect low-quality text regardless of vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import select_texts, sample_labels, uniform_id_hash
from skyledger.llm.scratch import materialise
from skyledger.llm.text import (
    Texts,
    Words,
    iter_chunks,
    hash_pairs,
    split_on_whitespace,
)
from skyledger.operators.ordering import with_row_number
from skyledger.settings import require_positive

BUCKETS = 2**15
MAX_TARGETS = 200_000
# Log weights of longer documents are normalised to this length, about one sentence.
EXAMPLE_WORDS = 16

# Word unigrams, word bigrams, shape unigrams and shape bigrams each have their own buckets.
_NUM_NGRAM_TYPES = 4
# Additive smoothing: both models add this pseudocount to each bucket to limit the influence of rare buckets.
_PRIOR_COUNT = 5.0


def compute_importance_weights(
    docs: DataFrame, targets: DataFrame, max_targets: int = MAX_TARGETS
) -> DataFrame:
    """Return ``doc_id, n_words, log_weight`` per row, where ``log_weight`` is the target-to-raw log-likelihood ratio.

    ``targets`` lists the ``doc_id`` of high-quality documents; at most ``max_targets`` are sampled by hash. The raw
    model is fitted on every row, including duplicates. A text with no words has a null weight. If there are no
    targets, all other weights are 0.

    Texts are never truncated, and extra columns are ignored regardless of their names. Empty input returns no
    rows.
    """
    require_positive("the number of targets", max_targets)
    texts_df = select_texts(docs)
    target_ids_df = sample_labels(
        targets.selectExpr("bigint(doc_id) AS doc_id").distinct(), max_targets
    )
    flagged_df = texts_df.join(
        F.broadcast(target_ids_df.withColumn("is_target", F.lit(True))),
        "doc_id",
        "left",
    )
    counts_df = (
        flagged_df.mapInArrow(
            _count_ngram_buckets, "bucket long, raw long, target long"
        )
        .groupBy("bucket")
        .sum("raw", "target")
    )
    log_ratios = _compute_log_ratios(
        *(column.to_numpy() for column in counts_df.toArrow().columns)
    )

    def compute_log_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, buckets = _hash_ngrams(chunk["text"])
            word_counts = np.diff(words.bounds)
            log_ratio_sums = np.bincount(
                words.owners(), log_ratios[buckets].sum(axis=0), len(chunk)
            ).astype(float)
            log_weights = pa.array(log_ratio_sums, mask=word_counts == 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": word_counts,
                    "log_weight": log_weights,
                }
            )

    return materialise(
        texts_df.mapInArrow(
            compute_log_weights, "doc_id long, n_words long, log_weight double"
        )
    )


def resample(
    weights: DataFrame,
    k: int | None = None,
    min_word_ratio: float = 0.5,
    seed: int = 0,
    example_words: int = EXAMPLE_WORDS,
) -> DataFrame:
    """Add ``draw`` (the sampling rank) and ``kept`` (draw <= k) to the output of :func:`compute_importance_weights`.

    Log weights scale with text length, so a long text in a less common language would rank below two words of junk.
    The log weight of a text longer than ``example_words`` is therefore normalised to that many words.

    ``k`` defaults to the number of documents whose weight is at least that of an example in which every word has a
    target-to-raw likelihood ratio of ``min_word_ratio``. The sample is then as large as the part of the corpus that
    resembles the target, and a corpus with no low-quality text is kept in full. A text with no words is never kept.
    The noise depends only on ``doc_id`` and ``seed``, so sampling is deterministic; duplicate rows get consecutive
    ranks.
    """
    require_positive("the number of words in an example", example_words)
    log_weight = F.col("log_weight") / F.greatest(
        F.col("n_words") / example_words, F.lit(1.0)
    )
    if k is None:
        k = weights.filter(
            log_weight >= example_words * F.log(F.lit(min_word_ratio))
        ).count()
    perturbed_df = weights.withColumn(
        "perturbed", log_weight - F.log(-F.log(uniform_id_hash(seed)))
    )
    ranked_df = with_row_number(
        perturbed_df, [F.desc_nulls_last("perturbed"), "doc_id"], "draw"
    ).drop("perturbed")
    return ranked_df.withColumn(
        "kept", (F.col("draw") <= k) & F.col("log_weight").isNotNull()
    )


def _hash_ngrams(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and the bucket of the n-gram ending at each word, with one row per n-gram type."""
    words = split_on_whitespace(column)
    first_word_indices = words.bounds[words.bounds < len(words.starts)]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = 0
        return shifted

    word_hashes = words._replace(data=Texts.of(pc.ascii_lower(column)).data).hashes()
    shapes = _encode_word_shapes(words) << 1 | (word_hashes == lag(word_hashes))
    ngrams = [
        word_hashes,
        hash_pairs(lag(word_hashes), word_hashes),
        hash_pairs(shapes, 0),
        hash_pairs(lag(shapes), shapes),
    ]
    return (
        words,
        (np.stack(ngrams) % BUCKETS).view(np.int64)
        + BUCKETS * np.arange(_NUM_NGRAM_TYPES)[:, None],
    )


def _encode_word_shapes(words: Words) -> np.ndarray:
    """Encode each word's first byte and last two bytes by class: lowercase, uppercase, digit, or the symbol itself."""
    char_classes = np.arange(256)
    char_classes[0x80:] = char_classes[ord("a") : ord("z") + 1] = ord("a")
    char_classes[ord("A") : ord("Z") + 1], char_classes[ord("0") : ord("9") + 1] = ord(
        "A"
    ), ord("0")
    first, next_to_last, last = (
        char_classes[words.data[offsets]]
        for offsets in (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
    )
    return first << 16 | next_to_last << 8 | last


def _count_ngram_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, _NUM_NGRAM_TYPES * BUCKETS), np.int64)
    for chunk in iter_chunks(batches):
        words, buckets = _hash_ngrams(chunk["text"])
        is_target = (
            chunk["is_target"].is_valid().to_numpy(zero_copy_only=False)[words.owners()]
        )
        raw_counts += np.bincount(buckets.ravel(), minlength=len(raw_counts))
        target_counts += np.bincount(
            buckets[:, is_target].ravel(), minlength=len(raw_counts)
        )
    seen_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "raw": raw_counts[seen_buckets],
            "target": target_counts[seen_buckets],
        }
    )


def _compute_log_ratios(
    buckets: np.ndarray, raw_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    expected_counts = raw_counts * (target_counts.sum() / max(1, raw_counts.sum()))
    log_ratios = np.zeros(_NUM_NGRAM_TYPES * BUCKETS, np.float32)
    log_ratios[buckets] = np.log(
        (target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT)
    )
    return log_ratios
