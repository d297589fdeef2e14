"""The manifest of a full run, used to reconcile two runs or two copies of a run's output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from skyledger.concurrency import run_concurrently
from skyledger.functions.literals import text
from skyledger.operators.small_tables import create_inline_table
from skyledger.operators.summaries import summarise
from skyledger.storage.store import TableStore

# A table's control total is the sum of the first of these columns found in its schema.
_REVENUE_COLUMNS = ("revenue_usd", "total_revenue", "sum_revenue")


def publish_manifest(
    name: str, table_names: Sequence[str], store: TableStore
) -> DataFrame:
    """Read the tables back and write their row counts and revenue totals. Written last, this marks a complete run."""
    # Add a zero-count placeholder row per table so that empty tables still appear in the manifest.
    placeholder_rows = [(table_name, 0, None) for table_name in table_names]
    dfs = [
        create_inline_table(
            store.spark,
            placeholder_rows,
            "table_name string, num_rows bigint, revenue double",
        )
    ]
    table_dfs = run_concurrently(
        store.spark, *(partial(store.read, table_name) for table_name in table_names)
    )
    for table_name, table_df in zip(table_names, table_dfs):
        revenue_sql = next(
            (column for column in _REVENUE_COLUMNS if column in table_df.columns),
            "double(NULL)",
        )
        dfs.append(table_df.selectExpr(text(table_name), "1L", revenue_sql))
    union_df = reduce(DataFrame.union, dfs)
    return store.replace(
        name,
        summarise(
            union_df,
            ["table_name"],
            row_count="sum(num_rows)",
            revenue_total="sum(revenue)",
        ),
    )
