"""Ingest the CSV export into typed tables and report rejected lines.

Each job reads the export in the input directory, unless ``csv_path`` specifies another file, directory or glob.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from skyledger.concurrency import run_concurrently
from skyledger.schema import EXPORT_HEADER, RECORD_TYPES, ROW_KEY
from skyledger.sources.csv_guessing import InferredSchema
from skyledger.sources.csv_import import CsvLayout
from skyledger.sources.csv_lines import read_export_lines, with_row_numbers
from skyledger.storage.store import TableSource, TableStore

logger = logging.getLogger(__name__)

EXPORT_LAYOUT = CsvLayout(EXPORT_HEADER, RECORD_TYPES)

# Table where full pipeline runs write the imported records with their ``row_no``.
NUMBERED_TABLE = "loaded_flights"


def import_flights_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_path: str | None = None,
    null_tokens: Collection[str] = (),
) -> DataFrame:
    """Load the CSV export into a typed table using the declared schema.

    A line is a valid record if it parses to 21 fields under RFC 4180 quoting. Fields map by position; empty values
    and failed casts become null. The string "None" is a delay category unless it is listed in ``null_tokens``.

    Writes records to ``imported_flights``, other non-blank lines and unexpected headers to ``quarantined_lines``,
    and the mismatched names in those headers to ``header_differences``.
    """
    lines = read_export_lines(spark, data_dir, csv_path)
    records = replace(EXPORT_LAYOUT, null_tokens=null_tokens).records(lines)
    return _store_import(
        lines, "imported_flights", records, TableStore(spark, output_dir)
    )


def csv_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Return every rejected line and unexpected header in the export, with the rejection reason.

    Writes ``csv_rejected_lines``.
    """
    rejected_lines = EXPORT_LAYOUT.faults(read_export_lines(spark, data_dir, csv_path))
    return TableStore(spark, output_dir).replace("csv_rejected_lines", rejected_lines)


def csv_header_differences(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Return each file's header fields that differ from the expected names, as a pre-import check."""
    return EXPORT_LAYOUT.header_differences(
        read_export_lines(spark, data_dir, csv_path)
    )


def guess_csv_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_path: str | None = None,
    aliases: Collection[str] = (),
) -> DataFrame:
    """Load the export using schema inference and report the inferred type of each field in each file.

    Writes the report to ``guessed_schema`` and the records to ``guessed_records``, using types compatible with all
    files. Each distinct header name becomes a column; an alias such as ``Load pct=Load_%`` maps an alternative
    spelling to another column.
    """
    if not all("=" in alias for alias in aliases):
        raise ValueError(
            "Write each alias as <name in the header>=<name of the column>."
        )
    renames = dict(alias.rsplit("=", 1) for alias in aliases)
    schema = InferredSchema.scan(read_export_lines(spark, data_dir, csv_path))
    tables = {
        "guessed_schema": schema.report,
        "guessed_records": lambda: schema.records(renames),
    }
    return TableStore(spark, output_dir).replace_all(tables)["guessed_schema"]


def publish_import(lines: DataFrame, store: TableStore) -> DataFrame:
    """Import the lines as a flights table, with ``row_no`` increasing across files, and return the stored table."""

    def build_numbered_records() -> DataFrame:
        return EXPORT_LAYOUT.records(with_row_numbers(lines), keep=[ROW_KEY])

    return _store_import(lines, NUMBERED_TABLE, build_numbered_records, store)


def _store_import(
    lines: DataFrame, table_name: str, records: TableSource, store: TableStore
) -> DataFrame:
    stored, _ = run_concurrently(
        store.spark,
        lambda: store.replace(table_name, records),
        lambda: _store_import_errors(lines, store),
    )
    return stored


def _store_import_errors(lines: DataFrame, store: TableStore) -> None:
    quarantined = store.replace(
        "quarantined_lines", EXPORT_LAYOUT.faults(lines).filter("reason <> 'blank'")
    )
    if not store.replace(
        "header_differences", EXPORT_LAYOUT.header_differences(quarantined)
    ).isEmpty():
        logger.warning(
            "Some CSV headers differ from the expected names; see header_differences in %s.",
            store.root,
        )
