"""Ingest each incoming CSV file exactly once and audit the outcome of every line."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.concurrency import run_concurrently
from skyledger.operators.small_tables import create_inline_table
from skyledger.operators.summaries import summarise
from skyledger.plans.ingest import EXPORT_LAYOUT
from skyledger.sources.csv_lines import batch_to_lines, stream_export
from skyledger.storage.store import TableStore
from skyledger.streaming.runner import for_each_batch

RECORD_TABLE = "ingested_flights"
QUARANTINE_TABLE = "ingest_quarantine"
AUDIT_TABLE = "ingest_accounts"

_AUDIT_SCHEMA = (
    "file_id bigint, outcome string, num_lines bigint, first_date date, last_date date"
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files that arrived since the last run and return an audit summary for every file ingested so far.

    Appends typed records to ``ingested_flights`` and invalid lines to ``ingest_quarantine``.
    """
    store = TableStore(spark, output_dir)
    for_each_batch(
        stream_export(spark, data_dir), store, RECORD_TABLE, partial(_load_batch, store)
    )
    audit_df = (
        store.read_parts(AUDIT_TABLE)
        if store.has(AUDIT_TABLE)
        else create_inline_table(spark, [], _AUDIT_SCHEMA)
    )
    return summarise(
        audit_df,
        ["file_id"],
        loaded_rows="sum(IF(outcome IN ('dated', 'undated'), num_lines, 0))",
        blank_lines="sum(IF(outcome = 'blank', num_lines, 0))",
        rejected_lines="sum(IF(outcome = 'rejected', num_lines, 0))",
        undated_rows="sum(IF(outcome = 'undated', num_lines, 0))",
        first_date="min(first_date)",
        last_date="max(last_date)",
    )


def _load_batch(store: TableStore, batch: DataFrame, number: int) -> None:
    """Write a micro-batch's records, quarantined lines and audit counts.

    The counts come from the written data, so they reflect the stored tables and avoid parsing the lines again.
    """
    lines = batch_to_lines(batch)
    records, errors = run_concurrently(
        store.spark,
        lambda: store.append(
            RECORD_TABLE,
            EXPORT_LAYOUT.records(lines, keep=["file_id", "line_no"]),
            number,
        ),
        lambda: store.append(QUARANTINE_TABLE, EXPORT_LAYOUT.faults(lines), number),
    )
    outcomes = (
        records.selectExpr(
            "file_id",
            "IF(flight_date IS NULL, 'undated', 'dated') AS outcome",
            "flight_date",
        )
        .union(
            errors.filter("line_no <> 1").selectExpr(
                "file_id", "IF(reason = 'blank', 'blank', 'rejected')", "NULL"
            )
        )
        .union(lines.filter("line_no = 1").selectExpr("file_id", "'header'", "NULL"))
    )
    agg_exprs = {
        "num_lines": "count(*)",
        "first_date": "min(flight_date)",
        "last_date": "max(flight_date)",
    }
    store.append(
        AUDIT_TABLE, summarise(outcomes, ["file_id", "outcome"], **agg_exprs), number
    )
