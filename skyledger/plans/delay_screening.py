"""Single-column predictors of delay, used as baselines that the delay classifier should outperform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.evaluation import (
    ConfusionMatrix,
    count_pairs,
    majority_class_confusion,
    roc_curve,
)
from skyledger.operators.small_tables import create_inline_table
from skyledger.plans.treatments import with_delay_flag
from skyledger.schema import MEASURES, STATUS_CLASSES
from skyledger.settings import require_choice
from skyledger.sources.tables import read_flights


def weather_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report for a baseline that predicts the majority class per weather condition."""
    flights = with_delay_flag(read_flights(spark, data_dir))
    return build_classification_report(
        spark, majority_class_confusion(flights, "weather_condition", "is_delayed")
    )


def auc_by_measure(
    spark: SparkSession, data_dir: str, *, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the exact ROC-AUC of each uncleaned measure used on its own as a delay score; ties count as 0.5."""
    require_choice("measure", measures, MEASURES)
    pair_counts = count_pairs(
        with_delay_flag(read_flights(spark, data_dir)), measures, "is_delayed"
    )
    rows = [
        (measure, counts.positives, counts.negatives, counts.auc)
        for measure, counts in pair_counts.items()
    ]
    return create_inline_table(
        spark, rows, "measure string, n_positive bigint, n_negative bigint, auc double"
    )


def score_roc_curve(
    spark: SparkSession, data_dir: str, *, score: str = "fuel_consumption_liters"
) -> DataFrame:
    """Return the full, exact ROC curve of an uncleaned measure against the delay flag."""
    require_choice("score", [score], MEASURES)
    return roc_curve(
        with_delay_flag(read_flights(spark, data_dir)), score, "is_delayed"
    )


def build_classification_report(
    spark: SparkSession, confusion: ConfusionMatrix
) -> DataFrame:
    """Return the confusion matrix and metrics for ``is_delayed`` predictions, labelled with the two status names."""
    renames = {
        "predicted_negative": "predicted_on_time",
        "predicted_positive": "predicted_delayed",
    }
    return confusion.report(spark, STATUS_CLASSES).withColumnsRenamed(renames)
