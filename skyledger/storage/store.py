"""A directory of named Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new version directory, ``<root>/<table>/<version>-<token>``, and is committed only once
Spark writes its ``_SUCCESS`` marker. An overwritten table consists of its latest committed version;
an append-only table consists of all of them. For external tools, the text file ``<root>/<table>/_CURRENT``
points to the current directory of an overwritten table. Each table supports one writer at a time.

Superseded versions are retained so that active readers are unaffected, unless the session sets
``spark.skyledger.keptVersions``. A run then retains that many of the versions it wrote and deletes its
older ones. It never deletes versions written by other runs; :meth:`TableStore.superseded` lists them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from skyledger.concurrency import run_concurrently
from skyledger.storage.filesystem import (
    join_path,
    glob_paths,
    remove_folder,
    write_text,
)
from skyledger.storage.workspace import new_temp_path

logger = logging.getLogger(__name__)

# A DataFrame, or a factory function for cases where building the DataFrame triggers Spark jobs.
TableSource = DataFrame | Callable[[], DataFrame]

RETAINED_VERSIONS_SETTING = "spark.skyledger.keptVersions"
VERSION_POINTER = "_CURRENT"

_SUCCESS_MARKER = "_SUCCESS"

# Version directories written by this run with retention enabled, per table, oldest first.
_own_versions: dict[str, list[str]] = {}


class TableStore:
    """Versioned tables under ``root``, which defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = new_temp_path(spark) if root is None else str(root)

    def path(self, *segments: str) -> str:
        """Build a path under the store's root."""
        return join_path(self.root, *segments)

    def folders(self, name: str) -> dict[int, str]:
        """Return the table's committed directories keyed by version, in ascending order."""
        markers = glob_paths(self.spark, self.path(name, "[0-9]*-*", _SUCCESS_MARKER))
        version_dirs = [
            marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers
        ]
        return dict(
            sorted(
                (int(path.rpartition("/")[2].partition("-")[0]), path)
                for path in version_dirs
            )
        )

    def last_number(self, name: str) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self.folders(name), default=-1)

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.folders(name))

    def replace(
        self, name: str, source: TableSource, version: int | None = None
    ) -> DataFrame:
        """Overwrite the table with a new version and return a DataFrame backed by the written files."""
        df = source if isinstance(source, DataFrame) else source()
        with self.new_version(
            name, self.last_number(name) + 1 if version is None else version
        ) as version_dir:
            return self._write(df, version_dir)

    @contextmanager
    def new_version(self, name: str, version: int) -> Iterator[str]:
        """Yield a new version directory for Spark to write, then update the version pointer and apply retention."""
        version_dir = self._new_folder(name, version)
        yield version_dir
        write_text(
            self.spark, self.path(name, VERSION_POINTER), version_dir.rpartition("/")[2]
        )
        if (
            max_versions := int(self.spark.conf.get(RETAINED_VERSIONS_SETTING, "0"))
        ) > 0:
            version_dirs = _own_versions.setdefault(self.path(name), [])
            version_dirs.append(version_dir)
            while len(version_dirs) > max_versions:
                remove_folder(self.spark, version_dirs.pop(0))

    def superseded(self, name: str) -> list[str]:
        """List the committed directories of an overwritten table that are no longer read and can be deleted."""
        return list(self.folders(name).values())[:-1]

    def replace_all(self, tables: Mapping[str, TableSource]) -> dict[str, DataFrame]:
        """Build and overwrite multiple tables concurrently."""
        writes = [
            partial(self.replace, name, source) for name, source in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table written by :meth:`replace`."""
        return self.spark.read.parquet(self._folders_after(name, -1)[-1])

    def append(self, name: str, df: DataFrame, version: int) -> DataFrame:
        """Append rows as ``version`` and read them back. An existing version is reused, so retries are idempotent."""
        for marker in glob_paths(
            self.spark, self.path(name, f"{version:08d}-*", _SUCCESS_MARKER)
        ):
            return self.spark.read.schema(df.schema).parquet(
                marker.removesuffix(f"/{_SUCCESS_MARKER}")
            )
        return self._write(df, self._new_folder(name, version))

    def read_parts(self, name: str, after: int = -1) -> DataFrame:
        """Read the rows written by :meth:`append` in versions greater than ``after``."""
        return self.spark.read.parquet(*self._folders_after(name, after))

    def _folders_after(self, name: str, after: int) -> list[str]:
        version_dirs = [
            path for version, path in self.folders(name).items() if version > after
        ]
        if not version_dirs:
            raise FileNotFoundError(
                f"No finished table {name} is stored in {self.root}."
            )
        return version_dirs

    def _new_folder(self, name: str, version: int) -> str:
        return self.path(name, f"{version:08d}-{uuid.uuid4().hex[:8]}")

    def _write(self, df: DataFrame, version_dir: str) -> DataFrame:
        writer_with_success_marker(df).parquet(version_dir)
        logger.info("Stored %s", version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
