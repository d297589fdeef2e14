"""Read CSV input as a table of lines: file_id, line_no and line_text. Records never span multiple lines.

The export is either a ``flight_csv`` directory of text files, or a ``flight_csv.parquet`` table that
already contains their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.lookups import attach_lookup
from skyledger.operators.ordering import running_totals
from skyledger.operators.summaries import summarise
from skyledger.sources.tables import FILES_PER_BATCH, read_table, stream_table
from skyledger.storage.filesystem import join_path, escape_glob, glob_paths, path_exists
from skyledger.storage.workspace import checkpoint

EXPORT_NAME = "flight_csv"

_TEXT_COLUMNS = (
    "xxhash64(_metadata.file_path) AS file_id",
    "_metadata.file_block_start AS split",
    "value",
)


def read_export_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Read lines from ``csv_path`` if given, otherwise from the text or Parquet flight export in ``data_dir``."""
    export_dir = join_path(data_dir, EXPORT_NAME)
    if csv_path is None and not path_exists(spark, export_dir):
        return read_table(spark, data_dir, EXPORT_NAME)
    return read_csv_lines(spark, export_dir if csv_path is None else str(csv_path))


def stream_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight export as a stream. Use :func:`batch_to_lines` to convert each micro-batch to lines."""
    export_dir = join_path(data_dir, EXPORT_NAME)
    if not path_exists(spark, export_dir):
        return stream_table(spark, data_dir, EXPORT_NAME)
    return (
        spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
        .text(export_dir)
        .selectExpr(*_TEXT_COLUMNS)
    )


def batch_to_lines(batch_df: DataFrame) -> DataFrame:
    """Convert a micro-batch from :func:`stream_export` to numbered lines."""
    return batch_df if "line_no" in batch_df.columns else _number_lines(batch_df)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, directory or glob pattern; file_id is the ``xxhash64`` of the file's URI."""
    pattern = escape_glob(path) if path_exists(spark, path) else path
    if not glob_paths(spark, pattern):
        raise FileNotFoundError(f"The CSV input is missing: nothing lies at {path}.")
    text = spark.read.text(pattern)
    # Even an export with no flights has a header, so empty input is a failed delivery and must not replace valid data.
    if text.isEmpty():
        raise FileNotFoundError(
            f"The CSV input is missing: no file at {path} holds a line."
        )
    return _number_lines(text.selectExpr(*_TEXT_COLUMNS))


def with_row_numbers(lines: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` that increases across files, ordered by file_id and line_no."""
    file_stats = summarise(
        lines,
        ["file_id"],
        first_line="min(line_no)",
        span="max(line_no) - min(line_no) + 1",
    )
    file_ends = running_totals(file_stats, ["file_id"], {"last_row": "span"}).table
    offsets_df = checkpoint(
        file_ends.selectExpr(
            "file_id", "span", "last_row - span + 1 - first_line AS shift"
        )
    )
    joined_df = attach_lookup(lines, offsets_df, "file_id", "span", "line_no")
    return joined_df.withColumn("row_no", F.expr("line_no + shift")).drop("shift")


def _number_lines(text: DataFrame) -> DataFrame:
    """Assign line numbers within each file, including large files that are split across tasks.

    A task reads a split's lines in order and assigns consecutive ids, so each split needs only an offset and no text
    is shuffled. Spark recomputes splits on every scan based on the executors available at the time, so the input is
    read once and checkpointed, and both counting and numbering use that checkpoint.
    """
    df = checkpoint(
        text.selectExpr(
            "struct(file_id, split) AS part",
            "monotonically_increasing_id() AS id",
            "value",
        )
    )
    split_stats = summarise(df, ["part"], num_lines="count(*)", last_id="max(id)")
    last_line = F.sum("num_lines").over(
        Window.partitionBy("part.file_id").orderBy("part.split")
    )
    offsets_df = checkpoint(
        split_stats.select(
            "part", "num_lines", (last_line - F.col("last_id")).alias("shift")
        )
    )
    joined_df = attach_lookup(df, offsets_df, "part", "num_lines", "id")
    line_no = "id + coalesce(shift, raise_error('A split of the CSV input was not counted.')) AS line_no"
    return joined_df.selectExpr("part.file_id", line_no, "value AS line_text")
