"""Select columns by type or name, and clean or reshape them in bulk."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from skyledger.functions.literals import quoted
from skyledger.functions.values import finite_or_null, trim_to_null


def numeric_columns(
    df: DataFrame, without: Collection[str] = (), skip_suffixes: Sequence[str] = ()
) -> list[str]:
    """Return the numeric column names in schema order, excluding the given names and derived-column suffixes."""
    names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in names
        if name not in without and not name.endswith(tuple(skip_suffixes))
    ]


def with_finite_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast the columns to double and replace NaN and infinities with null. Defaults to all floating-point columns."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: finite_or_null(name) for name in columns})


def with_trimmed_text(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column and replace empty strings with null."""
    return df.withColumns(
        {name: trim_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(is_complete_sql(columns))


def is_complete_sql(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks that all the given columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with its 0-based ``position`` in ``columns`` and its ``value``.

    Grouping by position then aggregates all the columns in a single scan.
    """
    columns_sql = ", ".join(map(quoted, columns))
    return df.selectExpr(
        *map(quoted, keep), f"posexplode(array({columns_sql})) AS (position, value)"
    )
