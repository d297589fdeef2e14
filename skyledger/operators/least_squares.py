"""Ordinary least squares (OLS) regression with an intercept and classical inference.

:class:`CoMoments` scans the data once; any number of models over those columns can then be fitted from
its sufficient statistics. MLlib's estimator would scan once per target and provides no inference when
predictors are linearly dependent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.distributions import (
    SIGNIFICANCE_LEVEL,
    chi_square_tail,
    f_tail,
    normal_quantile_sql,
    normality_omnibus,
    to_reported_p_value,
    t_critical_value,
    t_two_sided_tail,
)
from skyledger.functions.literals import number, quoted
from skyledger.functions.matrices import invert_symmetric
from skyledger.functions.values import finite_or_null, finite_sql, linear_combination
from skyledger.operators.moments import CoMoments
from skyledger.operators.ordering import sum_squared_differences, with_row_number
from skyledger.operators.small_tables import create_inline_table

_COEFFICIENT_SCHEMA = (
    "term string, coefficient double, std_error double, t_value double, p_value double, "
    "ci_low double, ci_high double, significant boolean"
)
_VARIANCE_SCHEMA = "source string, df bigint, sum_of_squares double, mean_square double, f_value double, p_value double"
_DIAGNOSTIC_SCHEMA = (
    "skewness double, kurtosis double, jarque_bera double, omnibus double, jarque_bera_p double, omnibus_p double, "
    "durbin_watson double, condition_number double"
)


@dataclass(frozen=True)
class FitQuality:
    """ANOVA statistics and information criteria. AIC and BIC do not count the error variance as a parameter."""

    n_rows: int
    model_df: int
    error_df: int
    model_ss: float
    error_ss: float
    root_mse: float
    r_squared: float
    adj_r_squared: float
    f_value: float
    f_p_value: float
    log_likelihood: float
    aic: float
    bic: float

    @classmethod
    @np.errstate(divide="ignore", invalid="ignore")
    def from_sums(
        cls, n: int, model_df: int, model_ss: np.float64, error_ss: np.float64
    ) -> FitQuality:
        """Compute all statistics from the model and error sums of squares. Undefined statistics are NaN."""
        error_df = max(n - model_df - 1, 0)
        total_ss = model_ss + error_ss
        num_terms = model_df + 1
        mse = error_ss / (error_df or np.nan)
        f_value = model_ss / model_df / mse
        log_likelihood = -n / 2 * (np.log(2 * np.pi * error_ss / n) + 1)
        return cls(
            n_rows=n,
            model_df=model_df,
            error_df=error_df,
            model_ss=model_ss,
            error_ss=error_ss,
            root_mse=np.sqrt(mse),
            r_squared=model_ss / total_ss,
            adj_r_squared=1 - mse * (n - 1) / total_ss,
            f_value=f_value,
            f_p_value=to_reported_p_value(f_tail(f_value, model_df, error_df)),
            log_likelihood=log_likelihood,
            aic=-2 * log_likelihood + 2 * num_terms,
            bic=-2 * log_likelihood + num_terms * np.log(n),
        )


_QUALITY_TYPES = {
    field.name: "bigint" if field.type == "int" else "double"
    for field in fields(FitQuality)
}


@dataclass(frozen=True)
class LinearFit:
    """A fitted OLS model. The intercept comes first in ``coefficients`` and ``std_errors``."""

    target: str
    predictors: tuple[str, ...]
    coefficients: np.ndarray
    std_errors: np.ndarray
    quality: FitQuality
    condition_number: float
    # Predictor means and the inverse of the predictors' centred cross-product matrix.
    means: np.ndarray
    inverse_products: np.ndarray

    @np.errstate(divide="ignore", invalid="ignore")
    def coefficient_table(
        self,
        spark: SparkSession,
        intercept_name: str = "const",
        beside: Sequence[str] = (),
    ) -> DataFrame:
        """Return each term's estimate, standard error, two-sided t-test and 95% confidence interval.

        ``beside`` lists the :class:`FitQuality` fields to append to every row.
        """
        t_critical = t_critical_value(self.quality.error_df)
        rows = []
        for term, estimate, std_err in zip(
            [intercept_name, *self.predictors], self.coefficients, self.std_errors
        ):
            p_value = t_two_sided_tail(estimate / std_err, self.quality.error_df)
            significant = (
                None if math.isnan(p_value) else bool(p_value < SIGNIFICANCE_LEVEL)
            )
            interval = (
                estimate - t_critical * std_err,
                estimate + t_critical * std_err,
            )
            rows.append(
                (
                    term,
                    estimate,
                    std_err,
                    estimate / std_err,
                    to_reported_p_value(p_value),
                    *interval,
                    significant,
                )
            )
        fit_stats = tuple(getattr(self.quality, name) for name in beside)
        schema = ", ".join(
            [
                _COEFFICIENT_SCHEMA,
                *(f"{name} {_QUALITY_TYPES[name]}" for name in beside),
            ]
        )
        return create_inline_table(spark, [row + fit_stats for row in rows], schema)

    def quality_table(self, spark: SparkSession) -> DataFrame:
        """Return the :class:`FitQuality` statistics as a single-row DataFrame."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _QUALITY_TYPES.items()
        )
        return create_inline_table(spark, [astuple(self.quality)], schema)

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return the ANOVA table, which splits the corrected total sum of squares into model and error."""
        fit = self.quality
        rows = [
            (
                "Model",
                fit.model_df,
                fit.model_ss,
                fit.model_ss / (fit.model_df or np.nan),
                fit.f_value,
                fit.f_p_value,
            ),
            ("Error", fit.error_df, fit.error_ss, fit.root_mse**2, None, None),
            (
                "Corrected Total",
                fit.model_df + fit.error_df,
                fit.model_ss + fit.error_ss,
                None,
                None,
                None,
            ),
        ]
        return create_inline_table(spark, rows, _VARIANCE_SCHEMA)

    def with_residuals(self, df: DataFrame) -> DataFrame:
        """Add ``actual``, ``fitted`` and ``residual`` columns."""
        fitted = linear_combination(
            self.coefficients[0], self.predictors, self.coefficients[1:]
        )
        scored_df = df.withColumns(
            {"actual": finite_or_null(self.target), "fitted": fitted}
        )
        return scored_df.withColumn("fitted", finite_or_null("fitted")).withColumn(
            "residual", F.expr("actual - fitted")
        )

    def influence(self, df: DataFrame, key: str) -> DataFrame:
        """Return outlier and influence diagnostics for each fitted row, identified by its unique ``key``.

        Leave-one-out statistics are derived from each row's residual and leverage, so no refitting is needed.
        """
        n = self.quality.n_rows
        num_terms = len(self.coefficients)
        error_df = self.quality.error_df
        centred = [
            f"({quoted(name)} - {number(mean)})"
            for name, mean in zip(self.predictors, self.means)
        ]
        dot_products = [
            " + ".join(map("{} * {}".format, map(number, row), centred))
            for row in self.inverse_products
        ]
        leverage = " + ".join(
            [number(1 / (n or 1)), *map("{} * ({})".format, centred, dot_products)]
        )
        residuals_df = self.with_residuals(df).filter("residual IS NOT NULL")
        residuals_df = residuals_df.selectExpr(
            quoted(key), "residual", f"{leverage} AS leverage"
        )
        error_ss = number(self.quality.error_ss)
        row_ss = "try_divide(residual * residual, 1 - leverage)"
        rstudent = f"try_divide(residual, sqrt(try_divide({error_ss} - {row_ss}, {error_df - 1}) * (1 - leverage)))"
        cooks_d = f"try_divide({row_ss} * leverage * {error_df}, {num_terms} * {error_ss} * (1 - leverage))"
        return with_row_number(
            residuals_df, ["residual", quoted(key)], "rank"
        ).selectExpr(
            *map(quoted, residuals_df.columns),
            f"{finite_sql(rstudent)} AS rstudent",
            f"{finite_sql(cooks_d)} AS cooks_d",
            "abs(rstudent) > 2 AS is_outlier",
            f"leverage > {number(2 * num_terms / (n or 1))} AS high_leverage",
            f"cooks_d > {number(4 / (n or 1))} AS is_influential",
            f"{normal_quantile_sql(f'((rank - 0.375D) / {number(n + 0.25)})')} AS normal_quantile",
        )

    def residual_diagnostics(self, df: DataFrame, order_col: str) -> DataFrame:
        """Test this fit's ``residual`` column for normality and autocorrelation, sorted by the unique ``order_col``."""
        residuals_df = df.filter("residual IS NOT NULL")
        moments_df = residuals_df.selectExpr(
            "skewness(residual)", "kurtosis(residual)", "sum(residual * residual)"
        )
        moments, diff_ss = run_concurrently(
            df.sparkSession,
            moments_df.first,
            lambda: sum_squared_differences(residuals_df, order_col, "residual"),
        )
        skewness, excess_kurtosis, error_ss = (
            math.nan if value is None else value for value in moments
        )
        n = self.quality.n_rows
        kurtosis = excess_kurtosis + 3
        normality = (
            n / 6 * (skewness**2 + excess_kurtosis**2 / 4),
            normality_omnibus(n, skewness, kurtosis),
        )
        p_values = [
            to_reported_p_value(chi_square_tail(statistic, 2))
            for statistic in normality
        ]
        row = (
            skewness,
            kurtosis,
            *normality,
            *p_values,
            diff_ss / (error_ss or math.nan),
            self.condition_number,
        )
        return create_inline_table(df.sparkSession, [row], _DIAGNOSTIC_SCHEMA)


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> LinearFit:
    """Fit an OLS model on the rows where the target and all predictors are finite."""
    return solve_least_squares(
        CoMoments.scan(df, [target, *predictors]), target, predictors
    )


def solve_least_squares(
    moments: CoMoments, target: str, predictors: Sequence[str]
) -> LinearFit:
    """Fit an OLS model from co-moments. Collinear predictors share their effect; fitted values remain correct."""
    if not predictors:
        raise ValueError("Choose at least one predictor.")
    y, *x = moments.positions([target, *predictors])
    n = moments.num_rows
    means = moments.means[x]
    products = moments.products[np.ix_(x, x)]
    inverse, rank = invert_symmetric(products)
    slopes = inverse @ moments.products[x, y] if n else np.full(len(x), np.nan)
    total_ss = moments.products[y, y]
    model_ss = np.clip(slopes @ moments.products[x, y], 0, total_ss)
    quality = FitQuality.from_sums(n, rank, model_ss, total_ss - model_ss)
    unscaled_variances = np.append(
        1 / (n or np.nan) + means @ inverse @ means, np.diag(inverse)
    )
    return LinearFit(
        target=target,
        predictors=tuple(predictors),
        coefficients=np.append(moments.means[y] - means @ slopes, slopes),
        std_errors=quality.root_mse * np.sqrt(unscaled_variances),
        quality=quality,
        condition_number=(
            _condition_number(n, means, products) if rank == len(x) else math.nan
        ),
        means=means,
        inverse_products=inverse,
    )


def _condition_number(n: int, means: np.ndarray, products: np.ndarray) -> float:
    """Return the condition number of the unscaled design matrix, including the intercept.

    It is computed from a triangular factor with the same singular values.
    """
    factor = np.zeros((len(means) + 1, len(means) + 1))
    factor[0] = math.sqrt(n) * np.append(1, means)
    factor[1:, 1:] = np.linalg.cholesky(products).T
    return float(np.linalg.cond(factor))
