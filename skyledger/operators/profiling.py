"""Profile the columns of a table without cleaning them. NaN and infinities count as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.literals import number, quoted, text
from skyledger.operators.columns import stack_columns, with_finite_values
from skyledger.operators.quantiles import Quartiles
from skyledger.operators.summaries import stddev_sql, summarise, summarise_columns


def missing_value_report(df: DataFrame) -> DataFrame:
    """Report each column's position, data type and missing values, and whether the whole table is complete."""
    dtypes = dict(df.dtypes)
    missing_count_exprs = {
        name: f"(count(*) - count({quoted(name)}))" for name in dtypes
    }

    def build_aggregates(name: str) -> dict[str, str]:
        return {
            "column_no": str(list(dtypes).index(name) + 1),
            "data_type": text(dtypes[name]),
            "row_count": "count(*)",
            "missing_count": missing_count_exprs[name],
        }

    report_df = summarise_columns(
        with_finite_values(df), list(dtypes), build_aggregates, label="column_name"
    )
    return report_df.selectExpr(
        "*",
        "try_divide(100D * missing_count, row_count) AS missing_pct",
        "max(missing_count) OVER (PARTITION BY row_count) = 0 AS table_complete",
    )


def basic_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum and maximum of each column."""
    return summarise_columns(
        with_finite_values(df, columns), columns, _basic_statistics_sql
    )


def basic_statistics_by(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return :func:`basic_statistics` and the row count for each group."""
    stacked_df = stack_columns(with_finite_values(df, columns), columns, keep=keys)
    aggs = {"num_rows": "count(*)", **_basic_statistics_sql("value")}
    measure_expr = f"array({', '.join(map(text, columns))})[position] AS measure"
    return summarise(stacked_df, [*keys, "position"], **aggs).selectExpr(
        *map(quoted, keys), measure_expr, *aggs
    )


def describe(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return :func:`basic_statistics` with the given quartiles between the minimum and maximum columns."""

    def build_aggregates(name: str) -> dict[str, str]:
        basic_exprs = _basic_statistics_sql(name)
        stats = quartiles[name]
        max_expr = basic_exprs.pop("max_value")
        quartile_exprs = {
            "q1": number(stats.q1),
            "median_value": number(stats.median),
            "q3": number(stats.q3),
        }
        return {**basic_exprs, **quartile_exprs, "max_value": max_expr}

    return summarise_columns(
        with_finite_values(df, list(quartiles)), list(quartiles), build_aggregates
    )


def outlier_summary(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return each column's quartiles, IQR fences and count of values strictly outside the fences."""

    def build_aggregates(name: str) -> dict[str, str]:
        stats = quartiles[name]
        outlier_count_expr = f"count_if({_is_outlier_sql(name, stats)})"
        return {
            "n_values": f"count({quoted(name)})",
            "q1": number(stats.q1),
            "median_value": number(stats.median),
            "q3": number(stats.q3),
            "iqr": number(stats.iqr),
            "lower_fence": number(stats.lower_fence),
            "upper_fence": number(stats.upper_fence),
            "outlier_count": outlier_count_expr,
            "outlier_pct": f"try_divide(100D * {outlier_count_expr}, count(*))",
        }

    return summarise_columns(
        with_finite_values(df, list(quartiles)), list(quartiles), build_aggregates
    )


def outlier_rows(
    df: DataFrame, quartiles: Mapping[str, Quartiles], keep: Sequence[str]
) -> DataFrame:
    """Return one row per value strictly outside its column's IQR fences, with the side and the fence it crossed.

    Uses only filters and projections, so it also supports streaming DataFrames.
    """
    outlier_structs = []
    for name, stats in quartiles.items():
        low = number(stats.lower_fence)
        high = number(stats.upper_fence)
        outlier_structs.append(
            f"""struct({text(name)} AS measure, {quoted(name)} AS measure_value,
                       CASE WHEN {quoted(name)} < {low} THEN 'low'
                            WHEN {quoted(name)} > {high} THEN 'high' END AS side,
                       IF({quoted(name)} < {low}, {low}, {high}) AS fence)"""
        )
    return (
        with_finite_values(df, list(quartiles))
        .filter(
            " OR ".join(
                _is_outlier_sql(name, stats) for name, stats in quartiles.items()
            )
        )
        .selectExpr(*map(quoted, keep), f"inline(array({', '.join(outlier_structs)}))")
        .filter("side IS NOT NULL")
    )


def standardised_boxplots(
    df: DataFrame, quartiles: Mapping[str, Quartiles]
) -> DataFrame:
    """Return box plot statistics as z-scores for each column with at least one non-missing value.

    Each whisker extends to the most extreme value within its fence, but never ends inside the box.
    """

    def build_aggregates(name: str) -> dict[str, str]:
        quoted_col, stats = quoted(name), quartiles[name]
        low = number(stats.lower_fence)
        high = number(stats.upper_fence)
        return {
            "n_values": f"count({quoted_col})",
            "centre": f"avg({quoted_col})",
            "spread": stddev_sql(quoted_col, "stddev_pop"),
            "min": f"min({quoted_col})",
            "whisker_low": f"least(min(IF({quoted_col} >= {low}, {quoted_col}, NULL)), {number(stats.q1)})",
            "q1": number(stats.q1),
            "median": number(stats.median),
            "q3": number(stats.q3),
            "whisker_high": f"greatest(max(IF({quoted_col} <= {high}, {quoted_col}, NULL)), {number(stats.q3)})",
            "max": f"max({quoted_col})",
            "n_low": f"count_if({quoted_col} < {low})",
            "n_high": f"count_if({quoted_col} > {high})",
        }

    stat_names = ("min", "whisker_low", "q1", "median", "q3", "whisker_high", "max")
    z_scores = [
        f"IF(spread > 0, ({stat} - centre) / spread, 0D) AS z_{stat}"
        for stat in stat_names
    ]
    boxplot_df = summarise_columns(
        with_finite_values(df, list(quartiles)), list(quartiles), build_aggregates
    )
    return boxplot_df.filter("n_values > 0").selectExpr(
        "measure", "n_values", *z_scores, "n_low", "n_high"
    )


def _basic_statistics_sql(column: str) -> dict[str, str]:
    quoted_col = quoted(column)
    return {
        "n_values": f"count({quoted_col})",
        "mean_value": f"avg({quoted_col})",
        "std_value": stddev_sql(quoted_col),
        "min_value": f"min({quoted_col})",
        "max_value": f"max({quoted_col})",
    }


def _is_outlier_sql(column: str, stats: Quartiles) -> str:
    return f"({quoted(column)} < {number(stats.lower_fence)} OR {quoted(column)} > {number(stats.upper_fence)})"
