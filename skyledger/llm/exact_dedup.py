"""Exact deduplication against a persistent index of text digests, using only built-in Spark functions.

The index is a Parquet table, bucketed and sorted by SHA-256. Each incoming batch is reduced to its distinct digests,
and a sort-merge anti-join against the index finds the new ones to append. The index itself is never shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.literals import text
from skyledger.llm.corpus import select_texts
from skyledger.llm.scratch import get_shuffle_partitions, materialise
from skyledger.settings import require_positive
from skyledger.storage.filesystem import (
    qualify_path,
    join_path,
    make_folder,
    glob_paths,
)

_FOLDER_PREFIX = "digests-in-"


class DigestIndex:
    """Persistent mapping from text digest to the id of the retained document. Concurrent writers are not supported.

    ``buckets`` only applies when the index is created, and defaults to the session's shuffle partition count. An
    existing index at ``path`` keeps its bucket count, including across sessions.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        existing_paths = glob_paths(spark, join_path(path, f"{_FOLDER_PREFIX}*"))
        if existing_paths:
            buckets = int(existing_paths[0].rpartition(_FOLDER_PREFIX)[2])
        self.spark = spark
        self.buckets = get_shuffle_partitions(spark) if buckets is None else buckets
        require_positive("the number of buckets", self.buckets)
        table_path = qualify_path(
            spark, join_path(path, f"{_FOLDER_PREFIX}{self.buckets}")
        )
        self._table = (
            f"digest_index_{hashlib.sha256(table_path.encode()).hexdigest()[:24]}"
        )
        make_folder(spark, table_path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {text(table_path)}"
        )

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every indexed text."""
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return self._merged(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

        Texts are compared byte for byte, with null treated as empty. An already indexed text keeps its ``keep_id``;
        for a new text, the largest ``doc_id`` is retained. ``group_size`` counts the rows in this batch with the same
        text. Duplicate rows are each counted and get the same result. Adding a batch is idempotent, so an interrupted
        run can safely be retried.

        Texts are never truncated, and other columns are ignored regardless of their names. Empty input returns no
        rows.
        """
        # Salt the key to spread frequent texts across all tasks, avoiding skew in both the count and the final join.
        salt_sql = (
            f"int(pmod(xxhash64(doc_id), {get_shuffle_partitions(self.spark)})) AS salt"
        )
        hashed_docs = materialise(
            select_texts(docs).selectExpr(
                "doc_id", "unhex(sha2(text, 256)) AS digest", salt_sql
            )
        )
        # Materialise the digests, or Spark joins a small index before aggregating the duplicates.
        digests = materialise(
            hashed_docs.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        self.unseen(digests).write.insertInto(self._table)

        group_size = F.sum("count").over(Window.partitionBy("digest"))
        groups = self._merged(
            hashed_docs.groupBy("digest", "salt").count(), "inner"
        ).withColumn("group_size", group_size)
        return hashed_docs.join(groups, ["digest", "salt"]).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id = keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def _merged(self, digests: DataFrame, how: str) -> DataFrame:
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )
