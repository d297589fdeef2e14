"""Score document toxicity by matching clauses against a weighted finite-state grammar.

Training on labelled data extends the lexicon with cues (words and stems) for insults and slights, and fits the grammar
weights. A document's log odds of being toxic are the background log odds plus the summed evidence of its clauses.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.corpus import sample_labels, select_utf8_texts
from skyledger.llm.scratch import get_shuffle_partitions, materialise
from skyledger.llm.text import split_by_category, iter_chunks
from skyledger.llm.toxic_grammar import (
    ATTACK_TYPES,
    NEGATION_SUFFIXES,
    PRIOR_WEIGHTS,
    SEED_WORDS,
    PUNCTUATION,
    build_clause_grammar,
)
from skyledger.operators.summaries import summarise

MAX_EXAMPLES = 20_000
STEM_LENGTHS = (3, 4, 5, 6, 7)

_WORD_PATTERN = r"[\p{L}\p{M}]+"
_SCORE_SCHEMA = "doc_id long, score double, clauses array<struct<clause: string, pattern: array<string>, weight: double>>"
# Significance threshold: a cue would appear in this many toxic documents by chance about once in 100,000 times.
_MIN_EVIDENCE_NATS = 11.5
_CUES_PER_DOCUMENT = 4
# Distinct words that share a stem within a document count as separate occurrences, up to this cap.
_WORDS_PER_STEM = 3
# Minimum fraction of a cue's documents that must be toxic, smoothed by adding one non-toxic document.
_MIN_PRECISION = {"insult": 0.95, "slight": 0.4}
# Slights are more likely benign in long texts, so the "diluted" weight is applied once per doubling beyond this length.
_UNDILUTED_BYTES = 1024
# Standard deviations of the weight priors. The dilution weight is applied repeatedly, so its prior is tighter.
_PRIOR_STDDEV = 4.0
_DILUTION_STDDEV = 0.2
_FITTING_STEPS = 400


def _build_seed_lexicon() -> dict[str, str]:
    return {word: tag for tag, words in SEED_WORDS.items() for word in words.split()}


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's lexicon and weights. The defaults give the untrained model."""

    # Maps lowercase words to tags. An entry ending in * is a stem whose length is in STEM_LENGTHS.
    lexicon: Mapping[str, str] = field(default_factory=_build_seed_lexicon)
    weights: Mapping[str, float] = field(
        default_factory=lambda: PRIOR_WEIGHTS | {"diluted": -0.4}
    )
    # Intercept: the log odds that a document with no matches is toxic.
    background: float = -4.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, clauses`` for each row: its toxicity probability and lowercased matching clauses.

        Texts with no matches, including null and empty texts, get the background probability. Duplicate rows are
        scored independently.

        Texts are never truncated, and other columns are ignored regardless of name. Empty input returns no rows.
        """
        schema = to_arrow_schema(StructType.fromDDL(_SCORE_SCHEMA))

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = _Matcher(self)
            for chunk in iter_chunks(batches):
                clauses = matcher.clauses(chunk["text"])
                evidence = np.array(
                    [
                        sum(math.exp(weight) for *_, weight in doc_clauses)
                        for doc_clauses in clauses
                    ]
                )
                yield pa.record_batch(
                    [chunk["doc_id"], _sigmoid(self.background + evidence), clauses],
                    schema=schema,
                )

        return select_utf8_texts(docs).mapInArrow(score_batches, _SCORE_SCHEMA)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the grammar to at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic``), sampled by hash.

    Null labels are ignored. Identical texts are deduplicated and labelled toxic if any copy is. Returns the untrained
    model unless both classes are present.
    """
    valid_labels = labels.where("toxic IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "int(boolean(toxic)) AS toxic"
    )
    examples = materialise(
        select_utf8_texts(docs)
        .join(F.broadcast(sample_labels(valid_labels, max_examples)), "doc_id")
        .groupBy(F.xxhash64("text").alias("doc_id"))
        .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel()
    model = ToxicityModel(
        _learn_lexicon(examples, class_counts[1] / (class_counts[0] + class_counts[1]))
    )
    matches = model.score(examples).selectExpr(
        "doc_id", "sort_array(clauses.pattern) AS patterns"
    )
    return _fit_weights(
        model,
        matches.join(examples, "doc_id").groupBy("patterns", "toxic").count().collect(),
    )


class _Matcher:
    """Runs the composed transducer. State resets on each line, so lines without an attack word can be skipped."""

    def __init__(self, model: ToxicityModel) -> None:
        self.weights = model.weights
        self.grammar = build_clause_grammar()
        self.tags = {
            **model.lexicon,
            **{char: tag for tag, chars in PUNCTUATION.items() for char in chars},
            "": "end",
        }
        self.token = regex.compile(
            rf"{_WORD_PATTERN}(?:(?<=n)['’]t\b)?|[{''.join(PUNCTUATION.values())}]|$"
        )
        self.attacks = pa.array(
            [entry for entry, tag in model.lexicon.items() if tag in ATTACK_TYPES],
            pa.string(),
        )

    def clauses(self, texts: pa.Array) -> list[list[tuple[str, list[str], float]]]:
        lines_per_text = pc.split_pattern(pc.utf8_lower(texts), "\n")
        lines = lines_per_text.flatten()
        rows = lines_per_text.value_parent_indices().to_numpy()
        words = split_by_category(lines, "LM")
        vocabulary, word_ids = words.vocabulary()
        stems = (
            pc.utf8_replace_slice(vocabulary, length, 2**30, "*")
            for length in STEM_LENGTHS
        )
        is_attack = np.any(
            [pc.is_in(cues, self.attacks) for cues in (vocabulary, *stems)], axis=0
        )
        matches = [[] for _ in range(len(texts))]
        sizes = pc.binary_length(texts).to_pylist()
        for line_index in np.unique(words.owners()[is_attack[word_ids]]):
            doublings = (sizes[rows[line_index]] // _UNDILUTED_BYTES).bit_length()
            matches[rows[line_index]].extend(
                self._run(lines[line_index].as_py(), doublings)
            )
        return matches

    def _run(self, line: str, doublings: int) -> Iterator[tuple[str, list[str], float]]:
        state = self.grammar.start
        clause_start = 0
        last_quote = max(map(line.rfind, PUNCTUATION["quote"]))
        for token in self.token.finditer(line):
            tag = "last_quote" if token.start() == last_quote else self._tag(token[0])
            state, output, features = self.grammar.arc(state, frozenset([tag]))
            # Each attack type is followed by its modifiers, so split there to get one pattern per attack.
            for start, end in pairwise(
                [
                    *(i for i, name in enumerate(features) if name in ATTACK_TYPES),
                    len(features),
                ]
            ):
                pattern = [
                    *features[start:end],
                    *["diluted"] * (doublings if features[start] == "slight" else 0),
                ]
                yield line[clause_start : token.end()].strip(), pattern, sum(
                    map(self.weights.get, pattern)
                )
            if "end" in output:
                clause_start = token.end()

    def _tag(self, token: str) -> str:
        if token.endswith(NEGATION_SUFFIXES):
            return "negator"
        cues = (token, *(f"{token[:length]}*" for length in STEM_LENGTHS))
        tags = [self.tags[cue] for cue in cues if cue in self.tags]
        return min(tags, key="slight".__eq__, default="word")


def _learn_lexicon(examples: DataFrame, base_rate: float) -> dict[str, str]:
    """Extend the seed lexicon with the cues most predictive of toxicity, and drop seed insults the labels contradict.

    Near-duplicates of a toxic text make all of its rare words correlate with toxicity, so each document votes only for
    its top few cues per tag. An insult needs at least one vote. A slight must either be statistically significant and
    get votes from at least half of its toxic documents, or rank first in at least two documents.
    """
    lexicon = _build_seed_lexicon()
    seed_insults = [word for word, tag in lexicon.items() if tag == "insult"]
    stems = ", ".join(
        f"IF(is_new AND length(word) >= {n}, left(word, {n}) || '*', NULL)"
        for n in STEM_LENGTHS
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    cues = (
        examples.repartition(get_shuffle_partitions(examples.sparkSession), "doc_id")
        .select("doc_id", "toxic", F.explode(words).alias("word"))
        .withColumn("is_new", ~F.col("word").isin(seed_insults))
        .withColumn("cue", F.expr(f"explode(array(word, {stems}))"))
        .where("cue IS NOT NULL")
    )
    doc_cue_counts = summarise(
        cues, ["doc_id", "toxic", "cue"], words=f"least(count(*), {_WORDS_PER_STEM})"
    )
    aggregations = {
        "seen": "count(*)",
        "guilty": "sum(toxic)",
        "uses": "sum(words)",
        "bad": "sum(words * toxic)",
    }
    cue_stats = materialise(
        summarise(doc_cue_counts, ["cue"], **aggregations).where("seen > 1")
    )
    # Log-likelihood ratio of the cue's toxic occurrence rate against the base rate.
    evidence = F.expr(
        f"bad * ln(bad / uses / {base_rate}D) + coalesce((uses - bad) * ln((1 - bad / uses) / {1 - base_rate}D), 0)"
    )
    precision = F.expr("guilty / (seen + 1)")
    tag_exprs = [
        F.when(precision >= max(threshold, base_rate), tag)
        for tag, threshold in _MIN_PRECISION.items()
    ]
    candidates = cue_stats.withColumns(
        {"evidence": evidence, "tag": F.explode(F.array_compact(F.array(*tag_exprs)))}
    )
    rank_window = Window.partitionBy("doc_id", "tag").orderBy(F.desc("best"))
    selected_cues = (
        cues.where("toxic = 1")
        .join(candidates, "cue")
        .groupBy("doc_id", "tag", "word")
        .agg(
            F.expr("max(struct(evidence, cue = word AS is_whole, cue, guilty)) AS best")
        )
        .withColumn("rank", F.dense_rank().over(rank_window))
        .where(F.col("rank") <= _CUES_PER_DOCUMENT)
        .select("doc_id", "tag", "rank", "best.cue", "best.evidence", "best.guilty")
        .distinct()
        .groupBy("tag", "cue", "evidence", "guilty")
        .agg(F.count("*").alias("named"), F.expr("count_if(rank = 1) AS explained"))
        .where(
            f"tag = 'insult' OR explained > 1 OR evidence >= {_MIN_EVIDENCE_NATS} AND 2 * named >= guilty"
        )
    )
    for rejected_seed in (
        cue_stats.where(F.col("cue").isin(seed_insults))
        .where("seen - 2 * guilty > 2 * sqrt(seen)")
        .collect()
    ):
        del lexicon[rejected_seed.cue]
    # Slights are inserted first, so a cue that qualifies for both tags is tagged as an insult.
    return {
        row.cue: row.tag for row in sorted(selected_cues.collect(), reverse=True)
    } | lexicon


def _fit_weights(
    model: ToxicityModel, grouped_examples: list[tuple[list[list[str]], int, int]]
) -> ToxicityModel:
    """Fit maximum a posteriori (MAP) weights from ``(patterns, label, document count)`` rows."""
    grouped_examples = sorted(grouped_examples)
    pattern_counts = [
        Counter(map(tuple, patterns)) for patterns, _, _ in grouped_examples
    ]
    patterns = sorted(set().union(*pattern_counts))
    feature_matrix = np.array(
        [[pattern.count(name) for pattern in patterns] for name in model.weights]
    )
    match_matrix = np.array(
        [[counts[pattern] for pattern in patterns] for counts in pattern_counts]
    )
    is_toxic, doc_counts = np.array([row[1:] for row in grouped_examples]).T

    prior = np.array([*model.weights.values(), model.background])
    stddevs = np.where(
        np.array([*model.weights, "background"]) == "diluted",
        _DILUTION_STDDEV,
        _PRIOR_STDDEV,
    )
    # Clip the initial weights at -1: a strongly negative weight makes a clause's evidence, and its gradient, vanish.
    weights = np.append(np.maximum(prior[:-1], -1), model.background)
    for step in range(_FITTING_STEPS):
        evidence = np.exp(weights[:-1] @ feature_matrix)
        residuals = doc_counts * (
            is_toxic - _sigmoid(weights[-1] + match_matrix @ evidence)
        )
        gradient = np.append(
            feature_matrix @ (residuals @ match_matrix * evidence), residuals.sum()
        )
        # Use sign updates with a decaying step size, since the gradients differ by orders of magnitude.
        weights += (
            np.sign(gradient - (weights - prior) / stddevs**2)
            * 0.2
            * 0.001 ** (step / _FITTING_STEPS)
        )
    return replace(
        model,
        weights=dict(zip(model.weights, weights.tolist())),
        background=float(weights[-1]),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
