"""Pearson correlations, significance tests, and per-group simple linear regression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from skyledger.functions.distributions import f_tail, to_reported_p_value
from skyledger.functions.literals import quoted
from skyledger.operators.columns import complete_cases, with_finite_values
from skyledger.operators.moments import CoMoments
from skyledger.operators.small_tables import create_inline_table
from skyledger.operators.summaries import summarise

_TEST_SCHEMA = "measure string, with_measure string, n_pairs bigint, pearson_r double, p_value double"


def correlation_triangle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each unordered column pair. Each column must be fully populated or entirely missing."""
    pairs = list(combinations(columns, 2))
    moments = CoMoments.scan(df, columns)
    if moments.num_rows == 0:
        tests_df = pairwise_correlation_tests(df, pairs)
        return tests_df.selectExpr(
            "measure AS measure_a", "with_measure AS measure_b", "pearson_r"
        )
    rows = [(*pair, moments.correlation(*pair)) for pair in pairs]
    return create_inline_table(
        df.sparkSession, rows, "measure_a string, measure_b string, pearson_r double"
    )


def pairwise_correlation_tests(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute Pearson's r and a two-sided test of zero correlation for each pair, using pairwise-complete rows."""
    stack_args = [
        f"{index}, {quoted(x)}, {quoted(y)}" for index, (x, y) in enumerate(pairs)
    ]
    finite_df = with_finite_values(
        df, sorted({name for pair in pairs for name in pair})
    )
    stacked_df = finite_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (pair, x, y)"
    )
    fits = {
        row.pair: (row.n_used, row.pearson_r)
        for row in fit_lines_by_group(stacked_df, ["pair"], "x", "y").collect()
    }
    rows = []
    for index, names in enumerate(pairs):
        n, r = fits.get(index, (0, None))
        rows.append((*names, n, r, _p_value(n, r)))
    return create_inline_table(df.sparkSession, rows, _TEST_SCHEMA)


def fit_lines_by_group(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group, returning n_used, slope, intercept and pearson_r.

    A constant ``x`` gives null estimates. A constant ``y`` gives a zero slope and a null correlation.
    """
    x_sql, y_sql = quoted(x), quoted(y)
    stats_df = summarise(
        complete_cases(df, [x, y]),
        keys,
        n_used="count(*)",
        x_varies=f"min({x_sql}) < max({x_sql})",
        y_varies=f"min({y_sql}) < max({y_sql})",
        min_y=f"min({y_sql})",
        mean_x=f"avg({x_sql})",
        mean_y=f"avg({y_sql})",
        var_x=f"var_pop({x_sql})",
        var_y=f"var_pop({y_sql})",
        covariance=f"covar_pop({x_sql}, {y_sql})",
    )
    estimates_df = stats_df.selectExpr(
        "*",
        "IF(x_varies, IF(y_varies, try_divide(covariance, var_x), 0D), NULL) AS slope",
        "IF(x_varies AND y_varies, try_divide(covariance, sqrt(var_x) * sqrt(var_y)), NULL) AS r",
    )
    return estimates_df.selectExpr(
        *map(quoted, keys),
        "n_used",
        "slope",
        "IF(y_varies, mean_y, min_y) - slope * mean_x AS intercept",
        "IF(abs(r) > 1, signum(r), r) AS pearson_r",
    )


def _p_value(n: int, r: float | None) -> float | None:
    if r is None or n < 3:
        return None
    unexplained = (1 - r) * (1 + r)
    return to_reported_p_value(
        f_tail((n - 2) * r * r / unexplained if unexplained else math.inf, 1, n - 2)
    )
