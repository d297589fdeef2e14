"""Standardise columns by their mean and population standard deviation.

MLlib's StandardScaler is not used because it divides by the sample standard deviation and operates on vectors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.literals import number, quoted
from skyledger.operators.summaries import stddev_sql, summarise_columns

SCALED_SUFFIX = "_scaled"


@dataclass(frozen=True)
class ScalerParams:
    """The mean and standard deviation of one column. Both are None if the column has no values."""

    mean_value: float | None
    std_value: float | None

    def standardised_sql(self, column: str) -> str:
        """Build SQL for the z-score. Non-null values map to 0 if the fitted column was constant."""
        if self.std_value == 0:
            return f"IF({quoted(column)} IS NULL, NULL, 0D)"
        return (
            f"({quoted(column)} - {number(self.mean_value)}) / {number(self.std_value)}"
        )

    def restore(self, z_score: float) -> float | None:
        """Convert a z-score back to the column's original units."""
        return (
            None
            if self.mean_value is None
            else self.mean_value + z_score * self.std_value
        )


def scaler_aggregates_sql(expr: str) -> dict[str, str]:
    """Build the SQL aggregates that compute :class:`ScalerParams` for ``expr``."""
    return {"mean_value": f"avg({expr})", "std_value": stddev_sql(expr, "stddev_pop")}


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Compute the mean and standard deviation of each column in a single scan."""
    if not columns:
        return {}
    rows = summarise_columns(
        df, columns, lambda name: scaler_aggregates_sql(quoted(name))
    ).collect()
    return {row.measure: ScalerParams(row.mean_value, row.std_value) for row in rows}


def apply_scalers(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    """Add a ``<column>_scaled`` z-score column for each column in ``scalers``."""
    return df.withColumns(
        {
            name + SCALED_SUFFIX: F.expr(scaler.standardised_sql(name))
            for name, scaler in scalers.items()
        }
    )


def scale_model_inputs(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    """Like :func:`apply_scalers`, but columns that were all null when fitted scale to 0 so that models ignore them."""
    zero_columns = {
        name + SCALED_SUFFIX: F.lit(0.0)
        for name, scaler in scalers.items()
        if scaler.mean_value is None
    }
    return apply_scalers(df, scalers).withColumns(zero_columns)


def scaled_column_names(columns: Sequence[str]) -> list[str]:
    """Return the names of the z-score columns."""
    return [name + SCALED_SUFFIX for name in columns]
