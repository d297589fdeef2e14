"""Linear regression models for revenue and other measures, with significance tests and residual diagnostics.

The dashboard model is fitted on all cleaned flights and supports label-encoded predictors. The batch report
model is fitted on the filtered flights with no missing values in its target or predictors.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.operators.histograms import Distributions
from skyledger.operators.least_squares import (
    LinearFit,
    fit_least_squares,
    solve_least_squares,
)
from skyledger.operators.moments import CoMoments
from skyledger.operators.small_tables import create_inline_table
from skyledger.plans.treatments import read_cleaned, read_filtered
from skyledger.schema import ENCODED_PREDICTORS, ROW_KEY
from skyledger.settings import require_choice, require_positive
from skyledger.storage.store import TableStore

logger = logging.getLogger(__name__)

# Dashboard options and their defaults.
TARGETS = ("revenue_usd", "customer_rating", "delay_minutes", "fuel_consumption_liters")
PREDICTORS = (
    "passengers",
    "seat_capacity",
    "load_factor_pct",
    "ticket_price_usd",
    "flight_duration_minutes",
    *ENCODED_PREDICTORS,
)
DEFAULT_TARGET = "revenue_usd"
DEFAULT_PREDICTORS = (
    "passengers",
    "ticket_price_usd",
    "flight_duration_minutes",
    "route_type_enc",
    "aircraft_type_enc",
)

REPORT_PREDICTORS = (
    "passengers",
    "ticket_price_usd",
    "flight_duration_minutes",
    "delay_minutes",
)

RESIDUAL_BINS = 30

_FIT_FIGURES = (
    "n_rows",
    "r_squared",
    "adj_r_squared",
    "f_value",
    "f_p_value",
    "log_likelihood",
    "aic",
    "bic",
)
_ROW_COUNT_SCHEMA = "rows_read bigint, rows_incomplete bigint, rows_used bigint"


def revenue_ols_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    target: str = DEFAULT_TARGET,
    predictors: Sequence[str] = DEFAULT_PREDICTORS,
) -> DataFrame:
    """Fit the dashboard regression and return its coefficients with t-tests and 95% confidence intervals.

    Writes ``ols_coefficients``, ``ols_fit_summary``, ``ols_residuals`` (fitted value and residual per flight),
    and the residual diagnostics and chart data.
    """
    _validate_model_columns(target, predictors)
    cleaned = read_cleaned(spark, data_dir, [target, *predictors])
    store = TableStore(spark, output_dir)
    return publish_regression(cleaned, store, target=target, predictors=predictors)[
        "ols_coefficients"
    ]


def ols_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return R-squared, the F-test and information criteria for the dashboard revenue regression."""
    _, fit = _fit_default_model(spark, data_dir)
    return fit.quality_table(spark).select(*_FIT_FIGURES)


def ols_residuals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the actual, fitted and residual revenue per flight for the dashboard regression.

    Writes ``ols_plot_range``, the minimum and maximum across both actual and fitted values.
    """
    residuals = _compute_residuals(*_fit_default_model(spark, data_dir))
    TableStore(spark, output_dir).replace(
        "ols_plot_range", _compute_plot_range(residuals)
    )
    return residuals


def ols_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the residuals for normality and serial correlation, and the design matrix for ill-conditioning."""
    cleaned, fit = _fit_default_model(spark, data_dir)
    return fit.residual_diagnostics(_compute_residuals(cleaned, fit), ROW_KEY).drop(
        "jarque_bera_p", "omnibus_p"
    )


def ols_residual_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bins: int = RESIDUAL_BINS,
) -> DataFrame:
    """Return a histogram of the regression residuals with equal-width bins.

    Writes ``ols_residual_histogram`` and the kernel density estimate ``ols_residual_density``.
    """
    require_positive("bins", bins)
    charts = _build_residual_charts(
        _compute_residuals(*_fit_default_model(spark, data_dir)), bins
    )
    return TableStore(spark, output_dir).replace_all(charts)["ols_residual_histogram"]


def ols_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate of the regression residuals, to overlay on their histogram."""
    return _build_residual_charts(
        _compute_residuals(*_fit_default_model(spark, data_dir))
    )["ols_residual_density"]


def ols_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each supported target on all supported predictors. All four models reuse the same co-moments."""
    columns = [*TARGETS, *PREDICTORS]
    moments = CoMoments.scan(read_cleaned(spark, data_dir, columns), columns)
    tables = [
        solve_least_squares(moments, target, PREDICTORS)
        .coefficient_table(spark, beside=["adj_r_squared"])
        .select(
            F.lit(target).alias("target"),
            "term",
            "coefficient",
            "std_error",
            "significant",
            "adj_r_squared",
        )
        for target in TARGETS
    ]
    return reduce(DataFrame.union, tables)


def revenue_regression_anova(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit the batch report revenue regression and return its coefficients with ANOVA statistics.

    Writes ``revenue_regression_anova``, ``revenue_variance_table`` and ``revenue_regression_rows`` (counts of rows
    read, dropped and used).
    """
    return publish_report_regression(
        read_filtered(spark, data_dir), TableStore(spark, output_dir)
    )


def revenue_variance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ANOVA table of explained and residual revenue variance for the batch report regression."""
    return fit_report_model(read_filtered(spark, data_dir)).variance_table(spark)


def revenue_influence_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute influence diagnostics for the batch report revenue regression.

    For each flight in the fit, returns the residual, leverage, externally studentised residual and Cook's distance,
    flags for the last three based on conventional thresholds, and the residual's normal quantile for a Q-Q plot.
    Writes ``revenue_influence_report``.
    """
    filtered = read_filtered(spark, data_dir)
    report = fit_report_model(filtered).influence(filtered, ROW_KEY)
    return TableStore(spark, output_dir).replace("revenue_influence_report", report)


def publish_regression(
    cleaned: DataFrame,
    store: TableStore,
    *,
    target: str = DEFAULT_TARGET,
    predictors: Sequence[str] = DEFAULT_PREDICTORS,
) -> dict[str, DataFrame]:
    """Write the regression tables: coefficients, fit summary, per-flight residuals, diagnostics and chart data."""
    _validate_model_columns(target, predictors)
    fit = fit_least_squares(cleaned, target, predictors)
    stored_tables = store.replace_all(
        {
            "ols_coefficients": fit.coefficient_table(store.spark),
            "ols_fit_summary": fit.quality_table(store.spark).select(*_FIT_FIGURES),
            "ols_residuals": _compute_residuals(cleaned, fit),
        }
    )
    residuals = stored_tables["ols_residuals"]
    charts, diagnostics = run_concurrently(
        store.spark,
        lambda: store.replace_all(
            {
                "ols_plot_range": _compute_plot_range(residuals),
                **_build_residual_charts(residuals),
            }
        ),
        lambda: store.replace(
            "ols_residual_diagnostics", fit.residual_diagnostics(residuals, ROW_KEY)
        ),
    )
    return {**stored_tables, "ols_residual_diagnostics": diagnostics, **charts}


def publish_report_regression(filtered: DataFrame, store: TableStore) -> DataFrame:
    """Write the batch report regression tables and row counts, and return the stored coefficient table."""
    spark = store.spark
    fit, rows_read = run_concurrently(
        spark, lambda: fit_report_model(filtered), filtered.count
    )
    row_counts = (rows_read, rows_read - fit.quality.n_rows, fit.quality.n_rows)
    logger.info(
        "The revenue regression read %d rows, dropped %d as incomplete and used %d.",
        *row_counts,
    )
    anova_metrics = [
        "n_rows",
        "model_ss",
        "error_ss",
        "f_value",
        "r_squared",
        "root_mse",
    ]
    terms = fit.coefficient_table(spark, "Intercept", beside=anova_metrics).drop(
        "ci_low", "ci_high", "significant"
    )
    tables = {
        "revenue_regression_anova": terms.withColumnsRenamed(
            {"coefficient": "estimate", "n_rows": "n_used"}
        ),
        "revenue_variance_table": fit.variance_table(spark),
        "revenue_regression_rows": create_inline_table(
            spark, [row_counts], _ROW_COUNT_SCHEMA
        ),
    }
    return store.replace_all(tables)["revenue_regression_anova"]


def fit_report_model(filtered: DataFrame) -> LinearFit:
    """Fit the batch report revenue regression."""
    return fit_least_squares(filtered, "revenue_usd", REPORT_PREDICTORS)


def _validate_model_columns(target: str, predictors: Sequence[str]) -> None:
    require_choice("target", [target], TARGETS)
    require_choice("predictor", predictors, PREDICTORS)


def _fit_default_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LinearFit]:
    cleaned = read_cleaned(spark, data_dir, [DEFAULT_TARGET, *DEFAULT_PREDICTORS])
    return cleaned, fit_least_squares(cleaned, DEFAULT_TARGET, DEFAULT_PREDICTORS)


def _compute_residuals(cleaned: DataFrame, fit: LinearFit) -> DataFrame:
    return fit.with_residuals(cleaned).select(ROW_KEY, "actual", "fitted", "residual")


def _compute_plot_range(residuals: DataFrame) -> DataFrame:
    return residuals.selectExpr(
        "min(least(actual, fitted)) AS smallest_value",
        "max(greatest(actual, fitted)) AS largest_value",
    )


def _build_residual_charts(
    residuals: DataFrame, bins: int = RESIDUAL_BINS
) -> dict[str, DataFrame]:
    distribution = Distributions.scan(residuals, ["residual"])
    return {
        "ols_residual_histogram": distribution.histograms(bins).drop("measure"),
        "ols_residual_density": distribution.densities().drop("measure"),
    }
