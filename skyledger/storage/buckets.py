"""A stored table that is bucketed by a key, so that joins on the key shuffle only the other side."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.literals import quoted, text
from skyledger.storage.filesystem import qualify_path, make_folder, glob_paths
from skyledger.storage.store import TableStore, writer_with_success_marker

_COUNT_PREFIX = "_buckets-"


@dataclass(frozen=True)
class BucketedTable:
    """A table in the store, bucketed by ``key``. Its files are plain Parquet, also readable by ``TableStore.read``."""

    store: TableStore
    name: str
    key: str

    @property
    def buckets(self) -> int | None:
        """The number of buckets, or None if the table does not exist or is not bucketed."""
        markers = glob_paths(
            self.store.spark, self.store.path(self.name, f"{_COUNT_PREFIX}*")
        )
        return int(markers[0].rpartition(_COUNT_PREFIX)[2]) if markers else None

    def replace(self, df: DataFrame, num_buckets: int, version: int) -> None:
        """Write a new table version without a shuffle. Each task writes one file per bucket it has rows for.

        ``df`` must not be empty, or Spark writes no file to infer the schema from.
        """
        if self.buckets not in (None, num_buckets):
            raise ValueError(
                f"The table {self.name} has {self.buckets} buckets, not {num_buckets}."
            )
        writer = (
            writer_with_success_marker(df)
            .format("parquet")
            .bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        with self.store.new_version(
            self.name, version
        ) as version_dir, self._catalog_entry() as temp_table:
            writer.saveAsTable(
                temp_table, path=qualify_path(self.store.spark, version_dir)
            )
        make_folder(
            self.store.spark,
            self.store.path(self.name, f"{_COUNT_PREFIX}{num_buckets}"),
        )

    def read(self) -> DataFrame:
        """Read the current version, exposing any bucketing metadata to Spark."""
        df = self.store.read(self.name)
        num_buckets = self.buckets
        if num_buckets is None:
            return df
        *_, version_dir = self.store.folders(self.name).values()
        with self._catalog_entry() as temp_table:
            self.store.spark.sql(
                f"CREATE TABLE {temp_table} ({df.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({quoted(self.key)}) INTO {num_buckets} BUCKETS LOCATION {text(version_dir)}"
            )
            return self.store.spark.table(temp_table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary catalog table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it deletes no files.
        """
        temp_table = f"skyledger_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.store.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
