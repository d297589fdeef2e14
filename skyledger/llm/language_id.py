"""Word-level language identification with a linear-chain conditional random field (CRF).

Only document-level labels are available, so training splices runs of words from documents in different languages into
code-switched sequences. From these, the CRF learns both the spelling of each language and the cost of a switch. Each
task trains on one partition of the sample, and the weights are averaged after every epoch (McDonald et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import uniform_id_hash, select_utf8_texts
from skyledger.llm.crf import SequenceBatch, Features, LinearChainCRF
from skyledger.llm.scratch import materialise
from skyledger.llm.text import (
    Texts,
    Words,
    split_by_category,
    iter_chunks,
    concat_ranges,
    run_bounds,
)
from skyledger.settings import require_positive

UNDETERMINED = "und"
MAX_EXAMPLES = 2000
EXAMPLES_PER_LANGUAGE = 1000
LEXICON_WORDS = 500

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"
_TRAINING_PARTITIONS = 8
_EPOCHS = 2
_BATCH_WORDS = 4096
_MIN_STEPS = 16
_MEAN_RUN_WORDS = 20


@dataclass(frozen=True)
class LanguageModel:
    """A CRF, its languages in label order, and a lexicon mapping frequent words to their language index."""

    languages: tuple[str, ...]
    lexicon: dict[str, int]
    field: LinearChainCRF

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict languages and return ``doc_id, lang_pred, score, spans`` for every row.

        ``lang_pred`` is the language with the largest expected share of the words, with ties broken by label order, and
        ``score`` is that share. ``spans`` holds the byte ranges of consecutive words with the same most likely
        language. Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has
        no languages. Duplicate rows are each labelled.

        Texts are never truncated, and other columns are ignored regardless of their names. Empty input returns no
        rows.
        """

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_predict_languages(self, chunk) for chunk in iter_chunks(batches))

        return select_utf8_texts(docs).mapInArrow(predict_batches, _PREDICTION_SCHEMA)

    def features(self, words: pa.Array) -> Features:
        """Extract affix, n-gram and lexicon features from an array of distinct words."""
        words = pc.utf8_lower(words)
        lexicon_indices = (
            pc.index_in(words, pa.array(list(self.lexicon), pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        return Features.of(
            words,
            np.array([*self.lexicon.values(), len(self.languages)])[lexicon_indices],
        )


def train_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train a model on at most ``max_examples`` whole documents that have a ``lang`` and at least one letter.

    Documents are sampled by hash, round-robin across languages and up to ``EXAMPLES_PER_LANGUAGE`` each, so that rare
    languages are learned as well as dominant ones.
    """
    require_positive("the number of examples", max_examples)
    labelled = select_utf8_texts(docs, F.col("lang").cast("string").alias("lang"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_ids = (
        _rank_within_language(materialise(labelled.select("doc_id", "lang")))
        .orderBy("turn", "lang")
        .limit(max_examples)
    )
    examples = materialise(
        labelled.join(F.broadcast(sample_ids), ["doc_id", "lang"]).dropDuplicates(
            ["lang", "turn"]
        )
    )
    language_counts = dict(examples.groupBy("lang").count().collect())
    languages = tuple(sorted(language_counts))
    model = LanguageModel(
        languages,
        _build_lexicon(examples, languages),
        LinearChainCRF.blank(len(languages)),
    )
    if len(languages) > 1:
        # Every partition must contain examples of every language.
        n_partitions = min(_TRAINING_PARTITIONS, *language_counts.values())
        for epoch in range(_EPOCHS):
            model = replace(
                model, field=_train_averaged_epoch(model, examples, n_partitions, epoch)
            )
    return model


def _rank_within_language(ids: DataFrame) -> DataFrame:
    """Return the ids with the smallest hashes in each language, with their rank in ``turn``.

    Ids whose hash is too large to be selected are filtered out first, to avoid sorting a dominant language in one task.
    """
    counts = materialise(ids.distinct().groupBy("lang").count())
    id_hash = uniform_id_hash()
    candidates = (
        ids.join(counts, "lang")
        .filter(id_hash * F.col("count") < 2 * EXAMPLES_PER_LANGUAGE)
        .drop("count")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(id_hash, "doc_id"))
    return (
        materialise(candidates)
        .withColumn("turn", rank)
        .filter(F.col("turn") <= EXAMPLES_PER_LANGUAGE)
    )


def _build_lexicon(examples: DataFrame, languages: tuple[str, ...]) -> dict[str, int]:
    """Map each language's top words by document frequency to the index of the language in which they rank highest."""
    words = F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked_words = (
        examples.select("lang", words.alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", rank)
    )
    rows = (
        ranked_words.filter(F.col("rank") <= LEXICON_WORDS)
        .select("rank", "lang", "word")
        .collect()
    )
    return {row.word: languages.index(row.lang) for row in sorted(rows, reverse=True)}


def _train_averaged_epoch(
    model: LanguageModel, examples: DataFrame, n_partitions: int, epoch: int
) -> LinearChainCRF:
    n_labels = len(model.languages)

    def train(partition: pa.Table) -> pa.Table:
        crf = _train_partition(
            model,
            partition.sort_by([("turn", "ascending"), ("lang", "ascending")]),
            epoch,
        )
        weights = np.vstack([crf.emissions, crf.transitions])
        return pa.table(
            {
                "label": np.arange(n_labels),
                "weights": [column.tobytes() for column in weights.T],
            }
        )

    def average(label_group: pa.Table) -> pa.Table:
        columns = [
            np.frombuffer(weights, np.float32)
            for weights in sorted(label_group["weights"].to_pylist())
        ]
        return pa.table(
            {
                "label": label_group["label"][:1],
                "weights": [np.mean(columns, axis=0).tobytes()],
            }
        )

    schema = "label long, weights binary"
    partitioned = examples.withColumn(
        "part", F.col("turn") % n_partitions
    ).repartitionById(n_partitions, "part")
    rows = (
        partitioned.groupBy("part")
        .applyInArrow(train, schema)
        .groupBy("label")
        .applyInArrow(average, schema)
        .collect()
    )
    weights = np.column_stack(
        [np.frombuffer(row.weights, np.float32) for row in sorted(rows)]
    )
    return LinearChainCRF(weights[:-n_labels], weights[-n_labels:])


def _train_partition(
    model: LanguageModel, partition: pa.Table, seed: int
) -> LinearChainCRF:
    """Train a copy of the model's CRF for one pass over the partition's words, split into runs and shuffled."""
    words, vocabulary, word_ids = _extract_words(partition["text"].combine_chunks())
    labels = np.array(
        [model.languages.index(lang) for lang in partition["lang"].to_pylist()]
    )[words.owners()]
    rng = np.random.default_rng(seed)
    run_offsets = run_bounds(
        words.owners(), np.cumsum(rng.random(len(word_ids)) < 1 / _MEAN_RUN_WORDS)
    )
    order = rng.permutation(len(run_offsets) - 1)
    spliced = concat_ranges(run_offsets[order], np.diff(run_offsets)[order])

    crf = LinearChainCRF(model.field.emissions.copy(), model.field.transitions.copy())
    squared_gradients = LinearChainCRF.blank(len(model.languages))
    for batch in np.array_split(
        spliced, min(len(order), max(_MIN_STEPS, len(spliced) // _BATCH_WORDS))
    ):
        unique_ids, inverse = np.unique(word_ids[batch], return_inverse=True)
        sequences = SequenceBatch(
            model.features(vocabulary.take(unique_ids)),
            inverse,
            np.arange(len(batch)) == 0,
        )
        crf.ascend(crf.gradient(sequences, labels[batch]), squared_gradients)
    return crf


def _extract_words(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Tokenise texts and return the words, the vocabulary and each word's vocabulary index.

    A word is a run of letters and combining marks that contains at least one letter.
    """
    words = split_by_category(texts, "LM")
    vocabulary, word_ids = words.vocabulary()
    valid_idx = np.flatnonzero(
        np.asarray(pc.match_substring_regex(vocabulary, r"\pL"))[word_ids]
    )
    words = Words(
        words.data,
        words.starts[valid_idx],
        words.ends[valid_idx],
        np.searchsorted(valid_idx, words.bounds),
    )
    return words, vocabulary, word_ids[valid_idx]


def _predict_languages(model: LanguageModel, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words, vocabulary, word_ids = _extract_words(chunk["text"])
    rows = words.owners()
    n_words = np.diff(words.bounds)
    # Column 0 represents "undetermined", so argmax selects it when all language probabilities are zero.
    marginals = np.zeros((len(word_ids), 1 + len(model.languages)), np.float32)
    if len(word_ids) and model.languages:
        sequences = SequenceBatch(
            model.features(vocabulary), word_ids, np.diff(rows, prepend=-1) > 0
        )
        marginals[:, 1:] = model.field.marginals(sequences)
    label_names = pa.array([UNDETERMINED, *model.languages])
    scores = np.stack(
        [np.bincount(rows, column, len(chunk)) for column in marginals.T]
    ) / np.maximum(n_words, 1)

    labels = marginals.argmax(axis=1)
    run_offsets = run_bounds(rows, labels)
    starts = run_offsets[:-1]
    doc_offsets = Texts.of(chunk["text"]).bounds[rows[run_offsets[:-1]]]
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(labels[starts]),
            words.starts[starts] - doc_offsets,
            words.ends[run_offsets[1:] - 1] - doc_offsets,
        ],
        ["lang", "start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "lang_pred": label_names.take(scores.argmax(axis=0)),
            "score": np.minimum(scores.max(axis=0), 1.0),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.bounds).astype(np.int32), spans
            ),
        }
    )
