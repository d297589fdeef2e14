"""Exact binary classification metrics for scores and predictions. Labels are 0 or 1."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.literals import number, quoted
from skyledger.functions.values import finite_or_null
from skyledger.operators.columns import stack_columns, with_finite_values
from skyledger.operators.ordering import RunningTotals, running_totals
from skyledger.operators.small_tables import create_inline_table
from skyledger.operators.summaries import summarise

_REPORT_SCHEMA = (
    "row_label string, predicted_negative bigint, predicted_positive bigint, support bigint, "
    "precision_value double, recall_value double, f1_value double, accuracy double"
)


@dataclass(frozen=True)
class PairCounts:
    """Concordant and tied pair counts for a score, over all pairs of a positive and a negative row."""

    positives: int = 0
    negatives: int = 0
    concordant: int = 0
    tied: int = 0

    @property
    def pairs(self) -> int:
        return self.positives * self.negatives

    @property
    def discordant(self) -> int:
        return self.pairs - self.concordant - self.tied

    @property
    def auc(self) -> float | None:
        """The area under the ROC curve, with ties weighted 0.5; None if either class is missing."""
        return _safe_divide(2 * self.concordant + self.tied, 2 * self.pairs)

    @property
    def somers_d(self) -> float | None:
        return _safe_divide(self.concordant - self.discordant, self.pairs)

    @property
    def gamma(self) -> float | None:
        return _safe_divide(self.concordant - self.discordant, self.pairs - self.tied)

    @property
    def tau_a(self) -> float | None:
        num_rows = self.positives + self.negatives
        return _safe_divide(
            2 * (self.concordant - self.discordant), num_rows * (num_rows - 1)
        )


def count_pairs(
    df: DataFrame, scores: Sequence[str], events: str, trials: str | None = None
) -> dict[str, PairCounts]:
    """Compute pair counts for each score column from its distinct values, without materialising the pairs.

    ``events`` is the 0/1 label or, if ``trials`` is given, the number of positives among the row's trials.
    """
    totals = _count_pairs_by_key(
        _count_labels_by_score(df, scores, events, trials), "position"
    ).collect()
    return dict.fromkeys(scores, PairCounts()) | {
        scores[row[0]]: PairCounts(*map(int, row[1:])) for row in totals
    }


def auc_per_group(df: DataFrame, key: str, score: str, label: str) -> DataFrame:
    """Compute ``auc`` for each group with a finite score, including the null key; null if either class is missing."""
    aggregations = {
        "positives": f"sum({quoted(label)})",
        "negatives": f"sum(1 - {quoted(label)})",
    }
    scored_df = df.withColumn("value", finite_or_null(score)).filter(
        "value IS NOT NULL"
    )
    pairs = _count_pairs_by_key(
        summarise(scored_df, [key, "value"], keep_null_keys=True, **aggregations), key
    )
    return pairs.selectExpr(
        quoted(key),
        "try_divide(concordant + tied / 2D, double(n_positive) * n_negative) AS auc",
    )


@dataclass(frozen=True)
class Roc:
    """Cumulative label counts per distinct finite score in descending order, used for both the ROC curve and AUC."""

    _steps: RunningTotals

    @classmethod
    def scan(cls, df: DataFrame, score: str, label: str) -> Roc:
        sums = {"true_positives": "positives", "false_positives": "negatives"}
        return cls(
            running_totals(
                _count_labels_by_score(df, [score], label).drop("position"),
                [F.desc("value")],
                sums,
            )
        )

    def curve(self) -> DataFrame:
        """Return true and false positive counts and rates for scores at or above each threshold."""
        cumulative, totals = self._steps
        return cumulative.selectExpr(
            "value AS threshold",
            *totals,
            f"try_divide(true_positives, {number(totals['true_positives'])}) AS tpr",
            f"try_divide(false_positives, {number(totals['false_positives'])}) AS fpr",
        )

    def area(self) -> float | None:
        """Return the AUC with ties weighted 0.5, or None if either class is missing."""
        cumulative, totals = self._steps
        [numerator] = cumulative.selectExpr(
            f"sum({_widen_count_sql('negatives')} * (2 * true_positives - positives))"
        ).first()
        return _safe_divide(int(numerator or 0), 2 * math.prod(totals.values()))


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct finite score as an inclusive threshold."""
    return Roc.scan(df, score, label).curve()


@dataclass(frozen=True)
class ConfusionMatrix:
    """A binary confusion matrix, with row counts indexed as ``cells[label, prediction]``."""

    cells: np.ndarray

    @classmethod
    def count(
        cls, df: DataFrame, label: str, prediction: str, weight: str | None = None
    ) -> ConfusionMatrix:
        """Count the rows, or sum their ``weight``, by 0/1 label and 0/1 prediction."""
        cells = np.zeros((2, 2), dtype=np.int64)
        count_sql = "count(*)" if weight is None else f"sum({quoted(weight)})"
        for actual, predicted, cell_count in summarise(
            df, [label, prediction], size=count_sql
        ).collect():
            cells[actual, predicted] = cell_count
        return cls(cells)

    @property
    def accuracy(self) -> float | None:
        return _safe_divide(int(self.cells.trace()), int(self.cells.sum()))

    def report(self, spark: SparkSession, class_names: Sequence[str]) -> DataFrame:
        """Return counts, precision, recall and F1 per class (0 if undefined), then macro and weighted averages."""
        correct = self.cells.diagonal()
        support = self.cells.sum(axis=1)
        predicted = self.cells.sum(axis=0)
        denominators = np.column_stack([predicted, support, (predicted + support) / 2])
        scores = correct[:, None] / np.where(denominators > 0, denominators, 1)
        counts = np.column_stack([self.cells, support])
        entries = [
            *zip(class_names, counts, scores),
            ("macro avg", counts.sum(axis=0), scores.mean(axis=0)),
            (
                "weighted avg",
                counts.sum(axis=0),
                support @ scores / max(support.sum(), 1),
            ),
        ]
        rows = [
            (name, *totals.tolist(), *metrics.tolist(), self.accuracy)
            for name, totals, metrics in entries
        ]
        return create_inline_table(spark, rows, _REPORT_SCHEMA)


def majority_class_confusion(df: DataFrame, key: str, label: str) -> ConfusionMatrix:
    """Return the confusion matrix for predicting the majority class per key, including null. Ties predict 0."""
    groups = summarise(
        df,
        [key],
        keep_null_keys=True,
        trials="count(*)",
        events=f"sum({quoted(label)})",
    )
    outcomes = groups.selectExpr(
        "int(2 * events > trials) AS guess",
        "posexplode(array(trials - events, events))",
    )
    return ConfusionMatrix.count(
        outcomes.toDF("guess", "label", "num_rows"), "label", "guess", "num_rows"
    )


def _count_pairs_by_key(label_counts: DataFrame, key: str) -> DataFrame:
    """Compute the :class:`PairCounts` fields per key, using a single running total ordered by key and score."""
    cumulative = running_totals(
        label_counts, [quoted(key), "value"], {"negatives_so_far": "negatives"}
    ).table
    return summarise(
        cumulative.withColumn("below", F.expr("negatives_so_far - negatives")),
        [key],
        keep_null_keys=True,
        n_positive="sum(positives)",
        n_negative="sum(negatives)",
        concordant=f"sum({_widen_count_sql('positives')} * below) - {_widen_count_sql('sum(positives)')} * min(below)",
        tied=f"sum({_widen_count_sql('positives')} * negatives)",
    )


def _count_labels_by_score(
    df: DataFrame, scores: Sequence[str], events: str, trials: str | None = None
) -> DataFrame:
    stacked_df = stack_columns(
        with_finite_values(df, scores),
        scores,
        keep=[events, trials] if trials else [events],
    )
    positives = f"sum({quoted(events)})"
    total = f"sum({quoted(trials)})" if trials else "count(*)"
    return summarise(
        stacked_df,
        ["position", "value"],
        positives=positives,
        negatives=f"{total} - {positives}",
    )


def _widen_count_sql(count: str) -> str:
    """Return SQL casting a count to decimal, since pair counts can overflow bigint at about six billion rows."""
    return f"CAST({count} AS DECIMAL(18, 0))"


def _safe_divide(numerator: int, denominator: int) -> float | None:
    return numerator / denominator if denominator else None
