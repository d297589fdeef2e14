"""Tests that linear models and correlation tests match a reference least-squares implementation on the same rows."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest
from pytest import approx

from skyledger.operators.least_squares import fit_least_squares
from skyledger.plans import report_tables, revenue_models, routes
from skyledger.plans.revenue_models import (
    DEFAULT_PREDICTORS,
    PREDICTORS,
    REPORT_PREDICTORS,
    TARGETS,
)
from skyledger.storage.store import TableStore
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows


def fit_reference_model(flights, target="revenue_usd", predictors=DEFAULT_PREDICTORS):
    design = brute.add_intercept(brute.numbers(flights, predictors))
    y = flights[target].to_numpy()
    return design, y, *brute.least_squares(design, y)


def test_coefficients_p_values_and_confidence_intervals(spark, data_dir, tmp_path):
    design, _, coefficients, std_errors, residuals = fit_reference_model(
        brute.load_cleaned_flights(data_dir)
    )
    dof = len(design) - 6

    result = revenue_models.revenue_ols_model(
        spark, data_dir, output_dir=tmp_path
    ).toPandas()

    assert result.term.tolist() == ["const", *DEFAULT_PREDICTORS]
    assert result.coefficient.to_numpy() == approx(coefficients, rel=1e-8)
    assert result.std_error.to_numpy() == approx(std_errors, rel=1e-8)
    p_values = [
        brute.compute_t_p_value(t_value, dof) for t_value in coefficients / std_errors
    ]
    assert result.p_value.tolist() == approx(
        [brute.zero_small_p_value(p_value) for p_value in p_values], abs=1e-9
    )
    assert result.significant.tolist() == [p_value < 0.05 for p_value in p_values]
    for t_critical in [
        *(result.ci_high - coefficients) / std_errors,
        *(coefficients - result.ci_low) / std_errors,
    ]:
        assert brute.compute_t_p_value(t_critical, dof) == approx(0.05, abs=1e-8)
    stored_residuals = (
        TableStore(spark, tmp_path).read("ols_residuals").orderBy("row_no").toPandas()
    )
    assert stored_residuals.residual.to_numpy() == approx(residuals, abs=1e-5)


def test_residual_density_matches_exact_gaussian_kde(spark, data_dir):
    *_, residuals = fit_reference_model(brute.load_cleaned_flights(data_dir))
    grid = np.linspace(residuals.min(), residuals.max(), 200)
    bandwidth = residuals.std(ddof=1) * len(residuals) ** -0.2
    exact = (
        np.exp(-(((grid[:, None] - residuals) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )

    curve = (
        revenue_models.ols_residual_density(spark, data_dir)
        .orderBy("point_no")
        .toPandas()
    )

    assert curve.x.to_numpy() == approx(grid) and curve.bandwidth.to_numpy() == approx(
        bandwidth
    )
    assert curve.density.to_numpy() == approx(exact, abs=0.001 * exact.max())


def test_influence_matches_leave_one_out_refits(spark, data_dir):
    flights = brute.load_filtered_flights(data_dir).dropna(
        subset=["revenue_usd", *REPORT_PREDICTORS]
    )
    design, y, coefficients, _, residuals = fit_reference_model(
        flights, predictors=REPORT_PREDICTORS
    )
    n = len(design)
    leverages = (np.linalg.qr(design)[0] ** 2).sum(axis=1)
    expected = []
    for i, (residual, leverage) in enumerate(zip(residuals, leverages)):
        loo_coefficients, _, loo_residuals = brute.least_squares(
            np.delete(design, i, axis=0), np.delete(y, i)
        )
        rstudent = residual / np.sqrt(
            loo_residuals @ loo_residuals / (n - 6) * (1 - leverage)
        )
        cooks_d = np.sum((design @ (coefficients - loo_coefficients)) ** 2) / (
            5 * residuals @ residuals / (n - 5)
        )
        expected.append(
            (
                residual,
                leverage,
                rstudent,
                cooks_d,
                abs(rstudent) > 2,
                leverage > 10 / n,
                cooks_d > 4 / n,
            )
        )

    report = (
        revenue_models.revenue_influence_report(spark, data_dir)
        .orderBy("row_no")
        .toPandas()
    )

    assert brute.numbers(report, report.columns[1:-1]) == approx(
        np.array(expected), rel=1e-6, abs=1e-9
    )
    quantiles = [NormalDist().inv_cdf((rank + 0.625) / (n + 0.25)) for rank in range(n)]
    assert report.sort_values(
        ["residual", "row_no"]
    ).normal_quantile.tolist() == approx(quantiles, abs=1e-8)


def test_fit_summary(spark, data_dir):
    _, y, _, _, residuals = fit_reference_model(brute.load_cleaned_flights(data_dir))
    n, unexplained = len(y), residuals.var() / y.var()
    log_likelihood = np.sum(
        -(residuals**2) / (2 * residuals.var())
        - np.log(2 * np.pi * residuals.var()) / 2
    )
    f_value = (1 - unexplained) / 5 / (unexplained / (n - 6))
    aic_bic = (12 - 2 * log_likelihood, 6 * np.log(n) - 2 * log_likelihood)
    expected = (
        n,
        1 - unexplained,
        1 - unexplained * (n - 1) / (n - 6),
        f_value,
        0.0,
        log_likelihood,
        *aic_bic,
    )

    assert tuple(revenue_models.ols_fit_summary(spark, data_dir).first()) == approx(
        expected, rel=1e-9
    )


def test_residuals_and_plot_range(spark, data_dir, tmp_path):
    _, y, _, _, residuals = fit_reference_model(brute.load_cleaned_flights(data_dir))

    result = (
        revenue_models.ols_residuals(spark, data_dir, output_dir=tmp_path)
        .orderBy("row_no")
        .toPandas()
    )

    expected = np.column_stack([y, y - residuals, residuals])
    assert brute.numbers(result, ["actual", "fitted", "residual"]) == approx(
        expected, abs=1e-5
    )
    plot_range = TableStore(spark, tmp_path).read("ols_plot_range").first()
    assert tuple(plot_range) == approx((expected[:, :2].min(), expected[:, :2].max()))


def test_residual_diagnostics(spark, data_dir):
    design, _, _, _, residuals = fit_reference_model(
        brute.load_cleaned_flights(data_dir)
    )
    skewness, kurtosis = (
        np.mean(brute.standardise(residuals) ** power) for power in (3, 4)
    )

    result = revenue_models.ols_residual_diagnostics(spark, data_dir).first()

    assert (result.skewness, result.kurtosis) == approx((skewness, kurtosis), rel=1e-8)
    assert result.jarque_bera == approx(
        len(residuals) / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4), rel=1e-8
    )
    assert result.durbin_watson == approx(
        np.sum(np.diff(residuals) ** 2) / np.sum(residuals**2), rel=1e-9
    )
    assert result.condition_number == approx(np.linalg.cond(design), rel=1e-8)
    assert result.omnibus > 0


def test_normality_statistics_include_p_values(spark):
    points = enumerate(np.random.default_rng(0).normal(size=(300, 2)).tolist())
    df = spark.createDataFrame(
        [(key, *point) for key, point in points], "key bigint, x double, y double"
    )

    fit = fit_least_squares(df, "y", ["x"])
    result = fit.residual_diagnostics(fit.with_residuals(df), "key").first()

    assert (result.jarque_bera_p, result.omnibus_p) == approx(
        np.exp([-result.jarque_bera / 2, -result.omnibus / 2])
    )


def test_residual_histogram_and_density(spark, data_dir, tmp_path):
    *_, residuals = fit_reference_model(brute.load_cleaned_flights(data_dir))
    counts, edges = np.histogram(residuals, bins=30)

    histogram_df = revenue_models.ols_residual_histogram(
        spark, data_dir, output_dir=tmp_path
    )

    assert_same_rows(
        histogram_df.collect(),
        zip(range(30), edges, edges[1:], counts.tolist()),
        tolerance=1e-7,
    )
    curve = (
        TableStore(spark, tmp_path)
        .read("ols_residual_density")
        .orderBy("point_no")
        .toPandas()
    )
    assert curve.density.sum() * (curve.x[1] - curve.x[0]) == approx(1, abs=0.01)


def test_ols_matches_reference_for_all_targets(spark, data_dir):
    flights = brute.load_cleaned_flights(data_dir)
    expected = []
    for target in TARGETS:
        _, y, coefficients, std_errors, residuals = fit_reference_model(
            flights, target, PREDICTORS
        )
        adjusted_r2 = 1 - residuals.var(ddof=11) / y.var(ddof=1)
        for term, coefficient, std_error in zip(
            ["const", *PREDICTORS], coefficients, std_errors
        ):
            significant = bool(
                brute.compute_t_p_value(coefficient / std_error, len(y) - 11) < 0.05
            )
            expected.append(
                (target, term, coefficient, std_error, significant, adjusted_r2)
            )

    assert_same_rows(
        revenue_models.ols_all_targets(spark, data_dir).collect(),
        expected,
        tolerance=1e-7,
    )


def test_report_regression_uses_complete_cases(spark, data_dir, tmp_path):
    flights = brute.load_filtered_flights(data_dir)
    complete_cases = flights.dropna(subset=["revenue_usd", *REPORT_PREDICTORS])
    _, y, coefficients, std_errors, residuals = fit_reference_model(
        complete_cases, predictors=REPORT_PREDICTORS
    )
    n, error_ss = len(y), residuals @ residuals
    model_ss = n * y.var() - error_ss
    mse = error_ss / (n - 5)
    model_stats = (
        n,
        model_ss,
        error_ss,
        model_ss / 4 / mse,
        model_ss / (model_ss + error_ss),
        np.sqrt(mse),
    )
    expected = [
        (
            term,
            coef,
            se,
            coef / se,
            brute.zero_small_p_value(brute.compute_t_p_value(coef / se, n - 5)),
            *model_stats,
        )
        for term, coef, se in zip(
            ["Intercept", *REPORT_PREDICTORS], coefficients, std_errors
        )
    ]

    anova_df = revenue_models.revenue_regression_anova(
        spark, data_dir, output_dir=tmp_path
    )

    assert_same_rows(anova_df.collect(), expected, tolerance=1e-7)
    assert tuple(
        TableStore(spark, tmp_path).read("revenue_regression_rows").first()
    ) == (len(flights), len(flights) - n, n)
    expected_variance_rows = [
        ("Model", 4, model_ss, model_ss / 4, model_ss / 4 / mse, 0.0),
        ("Error", n - 5, error_ss, mse, None, None),
        ("Corrected Total", n - 1, n * y.var(), None, None, None),
    ]
    assert_same_rows(
        revenue_models.revenue_variance_table(spark, data_dir).collect(),
        expected_variance_rows,
    )


def test_actual_vs_predicted_revenue_by_route(spark, data_dir):
    complete_cases = brute.load_filtered_flights(data_dir).dropna(
        subset=["revenue_usd", *REPORT_PREDICTORS]
    )
    *_, residuals = fit_reference_model(complete_cases, predictors=REPORT_PREDICTORS)
    expected = [
        (
            *route,
            len(rows),
            rows.revenue_usd.sum(),
            rows.revenue_usd.sum() - rows.residual.sum(),
            rows.residual.mean(),
        )
        for route, rows in complete_cases.assign(residual=residuals).groupby(
            ["departure_city", "arrival_city"]
        )
        if len(rows) >= 3
    ]

    assert_same_rows(
        routes.routes_against_revenue_model(spark, data_dir).collect(),
        expected,
        tolerance=1e-6,
    )


def test_correlation_tests_use_pairwise_deletion(spark, data_dir):
    flights = brute.load_filtered_flights(data_dir)

    results = report_tables.correlation_tests(spark, data_dir).collect()

    assert len(results) == 10
    for row in results:
        columns = [row.measure, row.with_measure]
        pairs = brute.numbers(flights.dropna(subset=columns), columns)
        r = np.corrcoef(pairs.T)[0, 1]
        dof = len(pairs) - 2
        p_value = brute.zero_small_p_value(
            brute.compute_t_p_value(r * np.sqrt(dof / (1 - r * r)), dof)
        )
        assert row[2:] == approx((len(pairs), r, p_value), abs=1e-9)


def test_least_squares_handles_collinear_predictors(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "2 * id + 1 AS b", "7 AS c", "3 * id + 5 + (id % 2) AS y"
    )
    a = np.arange(50.0)
    *_, expected = brute.least_squares(brute.add_intercept(a), 3 * a + 5 + a % 2)

    fit = fit_least_squares(df, "y", ["a", "b", "c"])

    assert fit.with_residuals(df).toPandas().residual.to_numpy() == approx(
        expected, abs=1e-9
    )
    assert fit.quality.model_df == 1


def test_least_squares_preserves_precision_with_large_offset(spark):
    df = spark.range(1000).selectExpr("1e12D + id AS x", "0.5D * id + (id % 2) AS y")
    assert fit_least_squares(df, "y", ["x"]).coefficients[1] == approx(
        0.5 + 3 / (1000**2 - 1), rel=1e-12
    )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"predictors": []}, "at least one predictor"),
        ({"predictors": ["passengers", "passengers"]}, "only once"),
        ({"predictors": "passengers"}, "a list"),
        ({"target": "passengers"}, "Unknown target"),
    ],
)
def test_invalid_settings_are_rejected_before_reading(spark, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        revenue_models.revenue_ols_model(spark, "no such folder", **settings)
