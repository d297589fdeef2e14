"""The dashboard's delay classifier: L2-regularised logistic regression on cleaned, standardised predictors.

The model minimises half the sum of squared slopes plus ``c_value`` times the total log loss. Predictors are
standardised over all flights, and the model is then fitted on the training set only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.operators.evaluation import ConfusionMatrix, Roc, count_pairs
from skyledger.operators.logistic import LogisticModel, fit_ridge_logistic
from skyledger.operators.sampling import (
    StratifiedSample,
    sample_by_stratum,
    proportional_quotas,
)
from skyledger.operators.scaling import (
    fit_scalers,
    scale_model_inputs,
    scaled_column_names,
)
from skyledger.operators.small_tables import create_inline_table
from skyledger.plans.delay_screening import build_classification_report
from skyledger.plans.treatments import read_cleaned, with_delay_flag
from skyledger.schema import ENCODED_PREDICTORS, DEFAULT_SEED, ROW_KEY, STATUS_CLASSES
from skyledger.settings import require_between, require_choice, require_positive
from skyledger.sources.tables import read_flights
from skyledger.storage.store import TableStore

# Options available in the dashboard, and their defaults.
PREDICTORS = (
    "flight_duration_minutes",
    "passengers",
    "load_factor_pct",
    "ticket_price_usd",
    "fuel_consumption_liters",
    *ENCODED_PREDICTORS,
)
C_VALUES = (0.01, 0.1, 1.0, 5.0, 10.0)
TEST_SHARE_RANGE = (0.1, 0.4)
DEFAULT_PREDICTORS = (
    "flight_duration_minutes",
    "weather_condition_enc",
    "aircraft_type_enc",
    "route_type_enc",
    "passengers",
)
DEFAULT_C = 1.0
DEFAULT_TEST_SHARE = 0.2

# A delay is predicted above this probability.
DECISION_THRESHOLD = 0.5

_METRIC_SCHEMA = "train_size bigint, test_size bigint, accuracy double, auc double"


def delay_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    predictors: Sequence[str] = DEFAULT_PREDICTORS,
    test_share: float = DEFAULT_TEST_SHARE,
    c_value: float = DEFAULT_C,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and evaluate the delay classifier, and score every flight with its probability of delay.

    Writes ``classifier_scores``, the ranked ``classifier_coefficients``, and for the test set
    ``classifier_metrics``, ``classifier_report`` with the confusion matrix, and ``classifier_roc_curve``.
    """
    _validate_settings(predictors, test_share, c_value)
    cleaned = read_cleaned(spark, data_dir, predictors)
    store = TableStore(spark, output_dir)
    stored = publish_classifier(
        cleaned,
        store,
        predictors=predictors,
        test_share=test_share,
        c_value=c_value,
        seed=seed,
    )
    return stored["classifier_scores"]


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the flights into training and test sets, stratified by ``is_delayed``.

    The test set is exactly ``test_share`` of the rows, rounded up. It depends on the seed but not on storage order.
    """
    flights = with_delay_flag(read_flights(spark, data_dir))
    return flights.select(
        ROW_KEY,
        "is_delayed",
        _sample_test_rows(flights, test_share, seed).is_drawn.alias("is_test"),
    )


def classifier_test_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the classifier's confusion matrix on the test set, with precision, recall and F1 for each class.

    Writes ``classifier_report``, which also includes accuracy and the macro and support-weighted averages.
    """
    confusion = ConfusionMatrix.count(
        _score_test_rows(spark, data_dir), "is_delayed", "predicted"
    )
    report = TableStore(spark, output_dir).replace(
        "classifier_report", build_classification_report(spark, confusion)
    )
    class_metrics = report.filter(F.col("row_label").isin(*STATUS_CLASSES))
    return class_metrics.withColumnRenamed("row_label", "class_name").drop("accuracy")


def classifier_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's ROC curve on the test set, with one point per distinct probability."""
    return _roc_curve_points(_compute_roc(_score_test_rows(spark, data_dir)))


def classifier_penalty_sweep(
    spark: SparkSession, data_dir: str, *, c_values: Sequence[float] = C_VALUES
) -> DataFrame:
    """Compare test accuracy and AUC across regularisation strengths. All models share the split and the data passes."""
    require_positive("the number of C values", len(c_values))
    dataset, test_sample = _standardise_and_split(
        read_cleaned(spark, data_dir, DEFAULT_PREDICTORS), DEFAULT_PREDICTORS
    )
    models = fit_delay_models(
        dataset.filter("NOT is_test"), DEFAULT_PREDICTORS, c_values
    )
    score_columns = {
        f"probability_{index}": model.probability()
        for index, model in enumerate(models)
    }
    test_scores = dataset.filter("is_test").withColumns(score_columns)
    accuracy_df = test_scores.select(
        *(
            F.avg((_predict_label(column) == F.col("is_delayed")).cast("int"))
            for column in score_columns
        )
    )
    accuracies, pair_counts = run_concurrently(
        spark,
        accuracy_df.first,
        lambda: count_pairs(test_scores, list(score_columns), "is_delayed"),
    )
    metrics = [
        (
            float(c_value),
            test_sample.num_left,
            test_sample.num_drawn,
            accuracy,
            pair_counts[column].auc,
            math.hypot(*model.slopes),
        )
        for c_value, model, column, accuracy in zip(
            c_values, models, score_columns, accuracies
        )
    ]
    return create_inline_table(
        spark, metrics, f"c_value double, {_METRIC_SCHEMA}, slope_norm double"
    )


def classifier_coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all available predictors by absolute standardised coefficient, using a model fitted on all flights."""
    cleaned = read_cleaned(spark, data_dir, PREDICTORS)
    [model] = fit_delay_models(
        scale_model_inputs(cleaned, fit_scalers(cleaned, PREDICTORS)), PREDICTORS
    )
    return _rank_coefficients(spark, PREDICTORS, model)


def publish_classifier(
    cleaned: DataFrame,
    store: TableStore,
    *,
    predictors: Sequence[str] = DEFAULT_PREDICTORS,
    test_share: float = DEFAULT_TEST_SHARE,
    c_value: float = DEFAULT_C,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Write the classifier's test metrics, classification report, ROC curve, ranked coefficients and all scores."""
    _validate_settings(predictors, test_share, c_value)
    spark = store.spark
    dataset, test_sample = _standardise_and_split(cleaned, predictors, test_share, seed)
    [model] = fit_delay_models(dataset.filter("NOT is_test"), predictors, [c_value])
    scores = with_prediction(dataset, model).select(
        ROW_KEY, "is_delayed", "is_test", "probability", "predicted"
    )
    scores = store.replace("classifier_scores", scores)
    test_scores = scores.filter("is_test")
    confusion, roc = run_concurrently(
        spark,
        lambda: ConfusionMatrix.count(test_scores, "is_delayed", "predicted"),
        lambda: _compute_roc(test_scores),
    )

    def build_metrics() -> DataFrame:
        return create_inline_table(
            spark,
            [
                (
                    test_sample.num_left,
                    test_sample.num_drawn,
                    confusion.accuracy,
                    roc.area(),
                )
            ],
            _METRIC_SCHEMA,
        )

    evaluation_tables = {
        "classifier_metrics": build_metrics,
        "classifier_report": build_classification_report(spark, confusion),
        "classifier_roc_curve": _roc_curve_points(roc),
        "classifier_coefficients": _rank_coefficients(spark, predictors, model),
    }
    return {**store.replace_all(evaluation_tables), "classifier_scores": scores}


def fit_delay_models(
    standardised: DataFrame,
    predictors: Sequence[str],
    c_values: Sequence[float] = (DEFAULT_C,),
) -> list[LogisticModel]:
    """Fit one model per C value, predicting ``is_delayed`` from the predictors' z-scores."""
    return fit_ridge_logistic(
        standardised, "is_delayed", scaled_column_names(predictors), c_values
    )


def with_prediction(standardised: DataFrame, model: LogisticModel) -> DataFrame:
    """Add the delay ``probability`` and the 0/1 ``predicted`` label; both are null if any predictor is null."""
    scored = standardised.withColumn("probability", model.probability())
    return scored.withColumn("predicted", _predict_label("probability"))


def _predict_label(probability_column: str) -> Column:
    return (F.col(probability_column) > DECISION_THRESHOLD).cast("int")


def _validate_settings(
    predictors: Sequence[str], test_share: float, c_value: float
) -> None:
    require_choice("predictor", predictors, PREDICTORS)
    require_between("test_share", test_share, *TEST_SHARE_RANGE)
    require_positive("c_value", c_value)


def _sample_test_rows(
    flights: DataFrame, test_share: float, seed: int
) -> StratifiedSample:
    require_between("test_share", test_share, *TEST_SHARE_RANGE)
    quota_fn = partial(proportional_quotas, share=test_share)
    return sample_by_stratum(flights, ROW_KEY, "is_delayed", (0, 1), quota_fn, seed)


def _standardise_and_split(
    cleaned: DataFrame,
    predictors: Sequence[str],
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, StratifiedSample]:
    scalers, test_sample = run_concurrently(
        cleaned.sparkSession,
        lambda: fit_scalers(cleaned, predictors),
        lambda: _sample_test_rows(cleaned, test_share, seed),
    )
    return (
        scale_model_inputs(cleaned, scalers).withColumn(
            "is_test", test_sample.is_drawn
        ),
        test_sample,
    )


def _score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset, _ = _standardise_and_split(
        read_cleaned(spark, data_dir, DEFAULT_PREDICTORS), DEFAULT_PREDICTORS
    )
    [model] = fit_delay_models(dataset.filter("NOT is_test"), DEFAULT_PREDICTORS)
    return with_prediction(dataset.filter("is_test"), model)


def _compute_roc(test_scores: DataFrame) -> Roc:
    return Roc.scan(test_scores, "probability", "is_delayed")


def _roc_curve_points(roc: Roc) -> DataFrame:
    return roc.curve().select("threshold", "fpr", "tpr")


def _rank_coefficients(
    spark: SparkSession, predictors: Sequence[str], model: LogisticModel
) -> DataFrame:
    sorted_terms = sorted(
        zip(predictors, model.slopes), key=lambda term: (-abs(term[1]), term[0])
    )
    rows = [(*term, rank) for rank, term in enumerate(sorted_terms, 1)]
    return create_inline_table(
        spark, rows, "predictor string, coefficient double, magnitude_rank int"
    )
