"""A merge-on-read table with one current record per flight, upserted from messages without a full rewrite.

A flight's current record is its latest message by sent_at and then message_id or, if it has no messages,
its last row in the history. The table is a snapshot plus a changelog, so a batch writes only the flights that
it changes. The snapshot is bucketed by flight and is never shuffled, either for lookups or for compaction.
Messages are compared with the stored records, so ordering, batching and duplicates do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.columns import complete_cases, with_finite_values
from skyledger.operators.lookups import is_broadcastable
from skyledger.operators.ordering import get_latest_per_key
from skyledger.schema import MESSAGE_KEY, ROW_KEY
from skyledger.storage.buckets import BucketedTable
from skyledger.storage.store import TableStore
from skyledger.storage.workspace import checkpoint

# Compact the changelog to one record per changed flight after this many batches, to keep reads cheap.
BATCHES_PER_MERGE = 32
# Rewrite the snapshot only when it has fewer than this many records per changed flight, so that the rewrite cost
# scales with the number of changes rather than the size of the history.
RECORDS_PER_CHANGE = 8

_KEY = "flight_id"
_VERSION = ("sent_at", MESSAGE_KEY)


@dataclass(frozen=True)
class CurrentRecords:
    """A stored table of current records, containing ``columns``, ``change_kind`` and the message version.

    ``change_kind`` is 'kept' for a flight found only in the history, 'inserted' for one found only in the feed,
    and 'updated' for one in both. With ``logs_replaced``, the changelog also stores each replaced record so that
    aggregates can retract it; otherwise a batch reads only the keys and versions of the stored records.
    """

    store: TableStore
    name: str
    columns: Sequence[str]
    logs_replaced: bool = False

    @property
    def version(self) -> int:
        """The number of batches applied so far; -1 before the table is created."""
        return max(self.store.last_number(self.name), self.store.last_number(self._log))

    def create(self, history: DataFrame) -> None:
        """Create the table from the latest history row of each flight, unless it already exists.

        Uses one bucket per input partition, and at least one per core.
        """
        if self.store.has(self.name):
            return
        latest_df = get_latest_per_key(
            with_finite_values(history.select(ROW_KEY, *self.columns)), _KEY, [ROW_KEY]
        )
        null_version_exprs = (
            "timestamp(NULL) AS sent_at",
            f"bigint(NULL) AS {MESSAGE_KEY}",
        )
        records = latest_df.selectExpr(
            *self.columns, "'kept' AS change_kind", *null_version_exprs
        )
        if complete_cases(history, [_KEY]).isEmpty():
            self.store.replace(self.name, records, 0)
        else:
            num_buckets = max(history.rdd.getNumPartitions(), self._buckets)
            self._snapshot.replace(
                records.repartition(num_buckets, _KEY), num_buckets, 0
            )

    def apply(self, messages: DataFrame) -> None:
        """Append messages that are newer than their flight's stored record to the changelog."""
        changes = self.newer_than_stored(messages)
        new_row = F.struct(*self._stored_columns, F.lit(1).alias("weight"))
        entries = (
            [new_row, F.col("old").withField("weight", F.lit(-1))]
            if self.logs_replaced
            else [new_row]
        )
        version = self.version + 1
        self.store.append(
            self._log,
            changes.select(F.inline(F.array(*entries))).filter("weight IS NOT NULL"),
            version,
        )
        if version - self._merged_at >= BATCHES_PER_MERGE:
            self._merge(version)

    def read(self) -> DataFrame:
        """Return the current record for each flight."""
        snapshot = self._snapshot.read()
        changelog = self._logged_since_snapshot()
        if changelog is None:
            return snapshot
        unchanged = snapshot.join(self._keys_of(changelog), _KEY, "left_anti")
        return unchanged.unionByName(
            get_latest_per_key(changelog, _KEY, _VERSION).repartition(
                self._buckets, _KEY
            )
        )

    def newer_than_stored(self, messages: DataFrame) -> DataFrame:
        """Return the records to upsert, each with the stored record it replaces, if any, in ``old``.

        The batch is first deduplicated to one message per flight, and stored records are filtered to those flights.
        """
        versioned_df = with_finite_values(messages.select(*self.columns, *_VERSION))
        incoming_df = checkpoint(get_latest_per_key(versioned_df, _KEY, _VERSION))
        keys = self._keys_of(incoming_df)
        changelog = self._logged_since_snapshot()
        record = F.struct(
            *(
                self._stored_columns
                if self.logs_replaced
                else ["change_kind", *_VERSION]
            )
        )
        snapshot_df = (
            self._snapshot.read()
            .join(keys, _KEY, "left_semi")
            .select(_KEY, record.alias("in_snapshot"))
        )
        old = F.col("in_snapshot")
        if changelog is not None:
            latest_changes = get_latest_per_key(
                changelog.join(keys, _KEY, "left_semi"), _KEY, _VERSION
            )
            incoming_df = incoming_df.join(
                latest_changes.select(_KEY, record.alias("in_log")), _KEY, "left"
            )
            old = F.coalesce("in_log", old)
        joined_df = (
            incoming_df.repartition(self._buckets, _KEY)
            .join(snapshot_df, _KEY, "left")
            .withColumn("old", old)
        )
        # History records have a null version, which sorts before all other versions.
        is_newer = (
            "old IS NULL OR (sent_at, message_id) > (old.sent_at, old.message_id)"
        )
        change_kind = (
            "IF(old.change_kind IN ('kept', 'updated'), 'updated', 'inserted')"
        )
        return (
            joined_df.filter(is_newer)
            .withColumn("change_kind", F.expr(change_kind))
            .drop("in_log", "in_snapshot")
        )

    def changes_after(self, version: int) -> DataFrame:
        """Return changelog entries after ``version``, with ``weight`` 1 for added records and -1 for replaced ones."""
        return self.store.read_parts(self._log, after=version)

    @property
    def _snapshot(self) -> BucketedTable:
        return BucketedTable(self.store, self.name, _KEY)

    @property
    def _buckets(self) -> int:
        return (
            self._snapshot.buckets or self.store.spark.sparkContext.defaultParallelism
        )

    @property
    def _log(self) -> str:
        return f"{self.name}_changes"

    @property
    def _merged_log(self) -> str:
        return f"{self.name}_merged_changes"

    @property
    def _merged_at(self) -> int:
        return max(
            self.store.last_number(self.name), self.store.last_number(self._merged_log)
        )

    @property
    def _stored_columns(self) -> list[str]:
        return [*self.columns, "change_kind", *_VERSION]

    def _keys_of(self, records: DataFrame) -> DataFrame:
        """Return the join keys, broadcast or repartitioned to match the buckets so the snapshot is not shuffled."""
        keys = records.select(_KEY)
        return (
            F.broadcast(keys)
            if is_broadcastable(keys)
            else keys.repartition(self._buckets, _KEY)
        )

    def _merge(self, version: int) -> None:
        latest_df = get_latest_per_key(self._logged_since_snapshot(), _KEY, _VERSION)
        compacted_df = self.store.replace(self._merged_log, latest_df, version)
        if (
            compacted_df.count() * RECORDS_PER_CHANGE
            > self.store.read(self.name).count()
        ):
            self._snapshot.replace(self.read(), self._buckets, version)

    def _logged_since_snapshot(self) -> DataFrame | None:
        compacted_version = self._merged_at
        parts = (
            [self.store.read(self._merged_log)]
            if compacted_version > self.store.last_number(self.name)
            else []
        )
        if self.version > compacted_version:
            parts.append(
                self.changes_after(compacted_version)
                .filter("weight > 0")
                .drop("weight")
            )
        return reduce(DataFrame.unionByName, parts) if parts else None
