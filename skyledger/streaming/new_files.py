"""Read an input table incrementally, skipping files processed by earlier runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from skyledger.operators.small_tables import create_inline_table
from skyledger.sources.tables import read_table, table_path
from skyledger.storage.filesystem import escape_glob
from skyledger.storage.store import TableStore


@contextmanager
def rows_of_new_files(
    data_dir: str, table: str, store: TableStore, ledger: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame of the rows in the table's new or modified files.

    Files are recorded in the ``ledger`` table only when the ``with`` block exits without an error, so an interrupted
    run reprocesses them on retry. Previously processed files are listed but never opened.
    """
    spark = store.spark
    source_df = read_table(store.spark, data_dir, table)
    listing = spark.read.load(table_path(data_dir, table), "binaryFile")
    files = listing.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )
    new_files = (
        files.join(store.read_parts(ledger), files.columns, "left_anti")
        if store.has(ledger)
        else files
    ).collect()
    if not new_files:
        yield source_df.limit(0)
        return
    yield spark.read.schema(source_df.schema).parquet(
        *(escape_glob(file.path) for file in new_files)
    )
    store.append(
        ledger,
        create_inline_table(spark, new_files, files.schema.toDDL()),
        store.last_number(ledger) + 1,
    )
