"""Fault injection helpers that simulate interrupted writes and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession


class SimulatedOutage(Exception):
    """Raised to simulate a failure of the machine running a job."""


@contextmanager
def failing_write(table: str, after: int = 0) -> Iterator[None]:
    """Let the first ``after`` writes to ``table`` succeed; later writes leave a corrupt file and raise."""
    original_write = DataFrameWriter.parquet
    attempts = count()

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        output_dir = Path(path)
        if output_dir.parent.name == table and next(attempts) >= after:
            output_dir.mkdir(parents=True)
            # Simulate a partial write with a truncated Parquet file.
            (output_dir / "part-00000.parquet").write_bytes(b"PAR1")
            raise SimulatedOutage(table)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", write_or_fail):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs to simulate the loss of every executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
