"""Grouped summaries, frequency tables and per-column statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.literals import quoted, text
from skyledger.operators.columns import complete_cases


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    /,
    *,
    keep_null_keys: bool = False,
    **aggregates: Column | str,
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, given as SQL strings or Columns.

    Rows with a null key are dropped unless ``keep_null_keys`` is set, in which case null forms its own group.
    """
    input_df = df if keep_null_keys else complete_cases(df, keys)
    agg_exprs = [
        (
            F.expr(f"{aggregate} AS {quoted(name)}")
            if isinstance(aggregate, str)
            else aggregate.alias(name)
        )
        for name, aggregate in aggregates.items()
    ]
    return input_df.groupBy(*map(quoted, keys)).agg(*agg_exprs)


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    label: str = "measure",
) -> DataFrame:
    """Return one summary row per column from a single aggregation, even if the input is empty.

    ``build_aggregates`` takes an input column name and returns the SQL expression for each output column.
    """
    structs = []
    for column in columns:
        fields = {label: text(column), **build_aggregates(column)}
        structs.append(
            f"named_struct({', '.join(f'{text(name)}, {sql}' for name, sql in fields.items())})"
        )
    return df.selectExpr(f"array({', '.join(structs)}) AS summary").selectExpr(
        "inline(summary)"
    )


def stddev_sql(expr: str, function: str = "stddev_samp") -> str:
    """Build SQL for a standard deviation that is exactly 0 for constant input.

    Merging partial aggregates can otherwise leave floating-point error.
    """
    return f"{function}({expr}) * int(min({expr}) < max({expr}))"


def value_counts(df: DataFrame, column: str, count: str = "num_rows") -> DataFrame:
    """Return the row count and percentage for each non-null value, most frequent first."""
    counts_df = summarise(df, [column], **{count: "count(*)"})
    percentage = 100.0 * F.col(count) / counts_df.agg(F.sum(count)).scalar()
    return counts_df.withColumn("share_pct", percentage).orderBy(
        F.desc(count), quoted(column)
    )


def frequency_tables(df: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Compute the frequency and cumulative frequency per label of each string column.

    Intended for low-cardinality labels. Labels are ordered by their smallest underlying value, nulls first.
    """
    structs = [
        F.struct(
            F.lit(name).alias("variable"),
            F.col(quoted(name)).alias("value"),
            label.alias("level_label"),
        )
        for name, label in labels.items()
    ]
    value_counts_df = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("variable", "level_label", "value")
        .count()
    )
    label_counts_df = value_counts_df.groupBy("variable", "level_label").agg(
        F.sum("count").alias("frequency"), F.min(F.struct("value")).alias("smallest")
    )
    window = Window.partitionBy("variable").orderBy("smallest", "level_label")
    return label_counts_df.withColumn(
        "cumulative_frequency", F.sum("frequency").over(window)
    ).drop("smallest")
