"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.storage.filesystem import remove_at_exit
from skyledger.storage.workspace import new_temp_path


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table and read it back. The table is deleted on application exit.

    The result survives executor loss. Joining with a stored table also reshuffles both sides, which gives the plan
    shape that adaptive query execution needs to split skewed join keys across tasks.
    """
    spark = df.sparkSession
    temp_path = new_temp_path(spark)
    df.write.parquet(temp_path)
    remove_at_exit(spark, temp_path)
    return spark.read.schema(df.schema).parquet(temp_path)


def release_shuffles(spark: SparkSession) -> None:
    """Free disk space used by completed stages. Spark only deletes shuffle files after a JVM garbage collection."""
    spark.sparkContext._jvm.System.gc()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
