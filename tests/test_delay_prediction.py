"""Test the delay classifier's train/test split and compare its fit and metrics with reference implementations."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pytest import approx

from skyledger.operators.logistic import fit_ridge_logistic
from skyledger.plans import delay_prediction
from skyledger.plans.delay_prediction import C_VALUES, DEFAULT_PREDICTORS, PREDICTORS
from skyledger.storage.store import TableStore
from tests.support import brute_force as brute
from tests.support import invented
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def plain(spark, data_dir):
    """Fit an in-memory reference model with default settings, using the library's train/test split."""
    flights = brute.load_cleaned_flights(data_dir)
    design = brute.add_intercept(
        brute.standardise(brute.numbers(flights, DEFAULT_PREDICTORS))
    )
    labels = flights.is_delayed.to_numpy()
    is_test = (
        delay_prediction.stratified_split(spark, data_dir)
        .orderBy("row_no")
        .toPandas()
        .is_test.to_numpy()
    )
    probs = brute.predict_probabilities(
        design, brute.fit_logistic_regression(design[~is_test], labels[~is_test], 1.0)
    )
    return SimpleNamespace(
        flights=flights, design=design, labels=labels, is_test=is_test, chances=probs
    )


@pytest.mark.parametrize("percent", [10, 20, 35])
def test_split_is_exact_and_stratified(spark, data_dir, percent):
    split = (
        delay_prediction.stratified_split(spark, data_dir, test_share=percent / 100)
        .orderBy("row_no")
        .toPandas()
    )

    assert split.is_test.sum() == math.ceil(len(split) * percent / 100)
    for _, stratum in split.groupby("is_delayed"):
        assert abs(stratum.is_test.sum() - len(stratum) * split.is_test.mean()) < 1
    for decile in np.array_split(split.is_test.to_numpy(), 10):
        assert (
            abs(decile.sum() - len(decile) * percent / 100)
            <= 2 * math.sqrt(len(decile)) + 2
        )


def test_split_depends_on_seed_but_not_file_layout(spark, awkward_dir, tmp_path):
    reordered_dir = invented.write_tables(
        tmp_path, files=5, flights=invented.make_edge_case_tables()["flights"][::-1]
    )
    split = set(delay_prediction.stratified_split(spark, awkward_dir).collect())

    assert (
        set(delay_prediction.stratified_split(spark, reordered_dir).collect()) == split
    )
    assert (
        set(delay_prediction.stratified_split(spark, awkward_dir, seed=1).collect())
        != split
    )


def test_classifier_scores_and_stored_metrics_match_reference(
    spark, data_dir, plain, tmp_path
):
    scores = (
        delay_prediction.delay_classifier(spark, data_dir, output_dir=tmp_path)
        .orderBy("row_no")
        .toPandas()
    )

    assert scores.is_test.tolist() == plain.is_test.tolist()
    assert scores.probability.to_numpy() == approx(plain.chances, abs=1e-7)
    assert scores.predicted.tolist() == (plain.chances > 0.5).tolist()
    probs = plain.chances[plain.is_test]
    labels = plain.labels[plain.is_test]
    metrics = (
        len(scores) - len(labels),
        len(labels),
        np.mean((probs > 0.5) == labels),
        brute.auc(probs, labels),
    )
    store = TableStore(spark, tmp_path)
    assert tuple(store.read("classifier_metrics").first()) == approx(metrics)
    assert store.read("classifier_report").count() == 4
    assert store.read("classifier_coefficients").count() == len(DEFAULT_PREDICTORS)
    assert (
        store.read("classifier_roc_curve").count()
        == scores.probability[scores.is_test].nunique()
    )


def test_classification_report_matches_confusion_matrix(spark, data_dir, plain):
    predictions = plain.chances[plain.is_test] > 0.5
    labels = plain.labels[plain.is_test]
    expected = []
    for label, name in enumerate(["On Time", "Delayed"]):
        counts = np.bincount(predictions[labels == label], minlength=2).tolist()
        precision = counts[label] / max(np.sum(predictions == label), 1)
        recall = counts[label] / sum(counts)
        f1_score = 2 * precision * recall / (precision + recall or 1)
        expected.append((name, *counts, sum(counts), precision, recall, f1_score))

    assert_same_rows(
        delay_prediction.classifier_test_report(spark, data_dir).collect(), expected
    )


def test_roc_curve_matches_reference_at_each_threshold(spark, data_dir, plain):
    probs = plain.chances[plain.is_test]
    labels = plain.labels[plain.is_test]
    expected = [
        (
            threshold,
            np.mean(probs[labels == 0] >= threshold),
            np.mean(probs[labels == 1] >= threshold),
        )
        for threshold in np.unique(probs.round(12)) - 1e-12
    ]

    assert_same_rows(
        delay_prediction.classifier_roc_curve(spark, data_dir).collect(),
        expected,
        tolerance=1e-7,
    )


def test_penalty_sweep_matches_reference(spark, data_dir, plain):
    is_test, expected = plain.is_test, []
    for c_value in C_VALUES:
        coefficients = brute.fit_logistic_regression(
            plain.design[~is_test], plain.labels[~is_test], c_value
        )
        probs = brute.predict_probabilities(plain.design[is_test], coefficients)
        labels = plain.labels[is_test]
        metrics = (
            np.mean((probs > 0.5) == labels),
            brute.auc(probs, labels),
            np.linalg.norm(coefficients[1:]),
        )
        expected.append((c_value, len(is_test) - len(labels), len(labels), *metrics))

    assert_same_rows(
        delay_prediction.classifier_penalty_sweep(spark, data_dir).collect(),
        expected,
        tolerance=1e-6,
    )


def test_coefficient_ranking_matches_reference(spark, data_dir, plain):
    design = brute.add_intercept(
        brute.standardise(brute.numbers(plain.flights, PREDICTORS))
    )
    slopes = brute.fit_logistic_regression(design, plain.labels, 1.0)[1:]
    expected = [
        (PREDICTORS[index], slopes[index], rank)
        for rank, index in enumerate(np.argsort(-np.abs(slopes)), 1)
    ]

    ranking_df = delay_prediction.classifier_coefficient_ranking(spark, data_dir)

    assert_same_rows(ranking_df.collect(), expected, tolerance=1e-7)


def test_ridge_logistic_handles_perfect_separation_and_skips_rows_with_nulls(spark):
    separable_df = spark.range(-20, 20).selectExpr(
        "(id + 0.5D) / 10 AS x", "int(id >= 0) AS y"
    )
    x = (np.arange(-20, 20) + 0.5) / 10
    incomplete_df = spark.createDataFrame([(None, 1), (5.0, None)], "x double, y int")

    [model] = fit_ridge_logistic(separable_df.union(incomplete_df), "y", ["x"], [10.0])

    assert (model.intercept, *model.slopes) == approx(
        brute.fit_logistic_regression(brute.add_intercept(x), x > 0, 10.0), abs=1e-6
    )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"predictors": ()}, "at least one predictor"),
        ({"test_share": 0.5}, "between"),
        ({"c_value": 0}, "positive"),
    ],
)
def test_rejects_invalid_settings_before_reading_input(spark, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        delay_prediction.delay_classifier(spark, "no such folder", **settings)
