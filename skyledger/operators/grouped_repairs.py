"""Impute, clip and sum numeric columns per group, for any number of groups.

Exact quantiles for all groups are computed from a single running total over the sorted distinct values, so neither
a large group nor the list of groups has to fit in memory on one node.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.literals import quoted
from skyledger.operators.columns import stack_columns, with_finite_values
from skyledger.operators.lookups import attach_lookup
from skyledger.operators.ordering import running_totals
from skyledger.operators.quantiles import IQR_MULTIPLIER
from skyledger.operators.summaries import summarise
from skyledger.storage.workspace import checkpoint


def sum_imputed_by_group(
    df: DataFrame, key: str, columns: Sequence[str], clip_cols: Collection[str] = ()
) -> DataFrame:
    """Sum each column per group after imputing missing values with the group median; null if all are missing.

    Columns in ``clip_cols`` are also clipped to the group's IQR fences, computed after imputation.
    """
    stacked_df = stack_columns(with_finite_values(df, columns), columns, keep=[key])
    counts_df = stacked_df.groupBy(
        F.struct(quoted(key), "position").alias("series"), "value"
    ).count()
    ranked_df = checkpoint(
        running_totals(
            counts_df, ["series", F.asc_nulls_last("value")], {"through": "count"}
        ).table
    )
    aggs = {
        "earlier": "min(through - count)",
        "present": "sum(IF(value IS NULL, 0, count))",
        "total": "sum(count)",
    }
    series_counts_df = checkpoint(
        summarise(ranked_df, ["series"], **aggs, weight="count(*)")
    )
    quartiles_df = summarise(
        attach_lookup(ranked_df, series_counts_df, "series", "weight", "through"),
        ["series"],
        median=_median_sql(),
        q1=_quantile_sql(_imputed_value_at_rank_sql, "total", 0.25),
        q3=_quantile_sql(_imputed_value_at_rank_sql, "total", 0.75),
        weight="count(*)",
    )
    imputed = "coalesce(value, median)"
    margin = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    clipped = f"least(greatest({imputed}, q1 - {margin}), q3 + {margin})"
    sums = {
        name: f"sum(count * {clipped if name in clip_cols else imputed}) FILTER (WHERE series.position = {position})"
        for position, name in enumerate(columns)
    }
    joined_df = attach_lookup(
        ranked_df, checkpoint(quartiles_df), "series", "weight", "through"
    )
    return summarise(
        joined_df.withColumn(key, F.col("series")[key]),
        [key],
        keep_null_keys=True,
        **sums,
    )


def _value_at_rank_sql(rank: str) -> str:
    return f"max(IF(earlier + {rank} BETWEEN through - count AND through - 1, value, NULL))"


def _imputed_value_at_rank_sql(rank: str) -> str:
    """Return SQL for the value at ``rank`` after imputed medians are inserted in the middle of the sorted values."""
    mid = "present DIV 2"
    n_nulls = "(total - present)"
    source_rank = f"CASE WHEN {rank} < {mid} THEN {rank} WHEN {rank} >= {mid} + {n_nulls} THEN {rank} - {n_nulls} END"
    return f"coalesce({_value_at_rank_sql(source_rank)}, {_median_sql()})"


def _median_sql() -> str:
    return _quantile_sql(_value_at_rank_sql, "present", 0.5)


def _quantile_sql(
    value_at_rank: Callable[[str], str], count_col: str, share: float
) -> str:
    rank = f"({count_col} - 1) * {share}D"
    lower = value_at_rank(f"floor({rank})")
    upper = value_at_rank(f"ceil({rank})")
    return f"({lower} + ({upper} - {lower}) * max({rank} % 1))"
