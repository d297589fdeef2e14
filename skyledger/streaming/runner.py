"""Run streaming queries with the ``availableNow`` trigger, resuming from checkpoints in the table store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyledger.storage.store import TableStore

# State grows with the message count, so keep it off the executor heap unless the session is configured otherwise.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SETTINGS_LOCK = Lock()


def append_to_table(df: DataFrame, store: TableStore, table_name: str) -> DataFrame:
    """Append each streamed row exactly once to the Parquet table ``table_name`` and return the full table."""
    output_path = store.path(table_name)
    _run_until_caught_up(
        df.writeStream.format("parquet").option("path", output_path), store, table_name
    )
    return store.spark.read.schema(df.schema).parquet(output_path)


def for_each_batch(
    df: DataFrame,
    store: TableStore,
    checkpoint_name: str,
    handler: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its batch ID. The last batch may be replayed after a restart."""
    _run_until_caught_up(
        df.writeStream.outputMode(mode).foreachBatch(handler), store, checkpoint_name
    )


def _run_until_caught_up(
    writer: DataStreamWriter, store: TableStore, checkpoint_name: str
) -> None:
    writer = writer.option(
        "checkpointLocation", store.path("_checkpoints", checkpoint_name)
    ).trigger(availableNow=True)
    with _SETTINGS_LOCK, _state_settings(store.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily; a query copies the session config when it starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
