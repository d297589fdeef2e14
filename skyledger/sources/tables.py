"""Readers for the input tables, stored in one directory as ``<table>.parquet`` files or subdirectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import RECORD_TYPES
from skyledger.storage.filesystem import holds_a_file, join_path, path_exists

# Raw tables keep the date as an unparsed string.
_RAW_RECORD = ", ".join(
    f"{name} {dtype}"
    for name, dtype in {**RECORD_TYPES, "flight_date": "string"}.items()
)

TABLE_SCHEMAS = {
    "flights": f"row_no bigint, {_RAW_RECORD}",
    "flight_feed": f"message_id bigint, sent_at timestamp, {_RAW_RECORD}",
    "flight_csv": "file_id bigint, line_no bigint, line_text string",
    "city_coords": "city string, lat double, lon double",
    "city_roles": "city string, role_name string",
    "format_rules": (
        "rule_id bigint, target_column string, match_text string, range_low double, range_high double, "
        "is_other boolean, label_text string"
    ),
}

# Maximum files per micro-batch, which limits the work lost if a job is interrupted while processing a backlog.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    _require_table(spark, data_dir, table)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flights table."""
    return read_table(spark, data_dir, "flights")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    _require_table(spark, data_dir, table)
    # The file stream source rejects a plain path to a single file, but a glob can match a file or a directory.
    pattern = join_path(data_dir, f"{{{table}.parquet}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.parquet(pattern)


def table_path(data_dir: str, table: str) -> str:
    """Return the expected path of an input table."""
    return join_path(data_dir, f"{table}.parquet")


def _require_table(spark: SparkSession, data_dir: str, table: str) -> None:
    path = table_path(data_dir, table)
    # The feed may have no messages yet; for any other table, an empty directory means a failed delivery.
    input_exists = path_exists if table == "flight_feed" else holds_a_file
    if not input_exists(spark, path):
        raise FileNotFoundError(
            f"The input table {table} is missing: nothing lies at {path}."
        )
