"""Operations that depend on a global row order, without moving the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.literals import array_literal, quoted
from skyledger.operators.columns import complete_cases
from skyledger.operators.summaries import summarise
from skyledger.settings import require_positive
from skyledger.storage.workspace import checkpoint

_PARTITION_ID_COLUMN = "_slice"

# Per the Spark docs, the lower 33 bits of monotonically_increasing_id() hold the row offset within the partition.
_ROW_OFFSET_MASK = 2**33 - 1

# Each merge round combines runs whose positions differ only in this many more low-order bits, which bounds the
# group size. Together the rounds cover all 64 bits of a bigint.
_BITS_PER_MERGE = (10, 16, 19, 19)


class RunningTotals(NamedTuple):
    """A DataFrame with running total columns, and the grand total of each."""

    table: DataFrame
    grand_totals: dict[str, int]


def running_totals(
    df: DataFrame, order: Sequence[Column | str], counts: Mapping[str, str]
) -> RunningTotals:
    """Add inclusive running totals of integer columns. ``counts`` maps each output column to its input column.

    Rows are range-partitioned and summed in parallel, with each partition offset by the total of the
    preceding partitions. ``order`` must uniquely identify each row.
    """
    partitioned_df = _materialise_partitions(df.repartitionByRange(*order))
    offsets = _compute_partition_offsets(
        partitioned_df, {name: F.sum(column) for name, column in counts.items()}
    )
    window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: _lookup_by_partition(offsets[name]) + F.sum(column).over(window)
        for name, column in counts.items()
    }
    # Hash partitioning would give some tasks several ranges and others none.
    repartitioned_df = partitioned_df.repartitionById(
        max(map(len, offsets.values())), _PARTITION_ID_COLUMN
    )
    result_df = repartitioned_df.withColumns(totals).drop(_PARTITION_ID_COLUMN)
    return RunningTotals(result_df, {name: offsets[name][-1] for name in counts})


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number column. ``order`` must uniquely identify each row."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = _materialise_partitions(
        sorted_df.withColumn(
            name, F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
        )
    )
    offsets = _compute_partition_offsets(indexed_df, {name: F.count("*")})
    return indexed_df.withColumn(
        name, _lookup_by_partition(offsets[name]) + F.col(name) + 1
    ).drop(_PARTITION_ID_COLUMN)


def top_n_rows(
    df: DataFrame, order: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows in the given order, ranked from 1. Each task keeps only its local top N."""
    require_positive("the number of rows", count)
    top_df = df.orderBy(*order).limit(count).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(rank_col, F.expr("int(monotonically_increasing_id()) + 1"))


def get_latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row by ``order`` for each non-null key. Nulls in ``order`` sort lowest.

    Spark limits each key to one row both before and after the shuffle, so skewed keys add no extra cost.
    """
    window = Window.partitionBy(quoted(key)).orderBy(
        *(F.desc(quoted(name)) for name in order)
    )
    ranked_df = complete_cases(df, [key]).withColumn(
        "_rank", F.row_number().over(window)
    )
    return ranked_df.filter("_rank = 1").drop("_rank")


def sum_squared_differences(df: DataFrame, order_col: str, value_col: str) -> float:
    """Return the sum of squared differences between consecutive values, ordered by ``order_col``.

    ``order_col`` holds unique bigint positions and may have gaps. Adjacent rows are merged into runs that
    track their first value, last value and partial sum; adjacent runs are then merged in the same way.
    """
    runs_df = df.selectExpr(
        # Flip the sign bit so that unsigned shifts preserve the order of negative positions.
        f"bigint({quoted(order_col)}) ^ shiftleft(1L, 63) AS place",
        f"{quoted(value_col)} AS head",
        f"{quoted(value_col)} AS tail",
        "0D AS total",
    )
    merge_exprs = [
        "min_by(head, offset) AS head",
        "max_by(tail, offset) AS tail",
        "sum(total) AS total",
    ]
    for bits in _BITS_PER_MERGE:
        runs_df = (
            runs_df.withColumn("offset", F.col("place").bitwiseAND(2**bits - 1))
            .withColumn("place", F.shiftrightunsigned("place", bits))
            .withColumn(
                "step",
                F.expr("head - lag(tail) OVER (PARTITION BY place ORDER BY offset)"),
            )
            .withColumn("total", F.expr("total + coalesce(step * step, 0)"))
            .groupBy("place")
            .agg(*map(F.expr, merge_exprs))
        )
    return sum(row.total for row in runs_df.collect())


def _materialise_partitions(partitioned_df: DataFrame) -> DataFrame:
    """Add a partition ID column and checkpoint the result.

    Every job resamples the range boundaries, so the partitions must be materialised before being read twice.
    """
    return checkpoint(
        partitioned_df.withColumn(_PARTITION_ID_COLUMN, F.spark_partition_id())
    )


def _compute_partition_offsets(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Return each aggregate's exclusive prefix sums across partitions, followed by its grand total."""
    totals = {
        row[_PARTITION_ID_COLUMN]: row
        for row in summarise(df, [_PARTITION_ID_COLUMN], **aggregates).collect()
    }
    partition_ids = range(max(totals, default=0) + 1)
    return {
        name: list(
            accumulate(
                (totals[i][name] if i in totals else 0 for i in partition_ids),
                initial=0,
            )
        )
        for name in aggregates
    }


def _lookup_by_partition(values: Sequence[int]) -> Column:
    return array_literal(values, "array<bigint>")[F.col(_PARTITION_ID_COLUMN)]
