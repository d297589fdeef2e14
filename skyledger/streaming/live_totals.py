"""Per-group counts, sums and means, maintained incrementally from the changelog of a current-records table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.summaries import summarise
from skyledger.streaming.current_records import CurrentRecords

# Values are summed separately in magnitude bins this many decimal digits wide. Retracting an extreme outlier then
# removes its own state row, without any loss of floating-point precision in the sums of the other values.
_DIGITS_PER_MAGNITUDE = 6


@dataclass(frozen=True)
class IncrementalAggregates:
    """Aggregates of ``measures`` by ``keys``, including null keys, after ``treatment`` filters and cleans records."""

    records: CurrentRecords
    treatment: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    measures: Sequence[str]

    def __post_init__(self) -> None:
        if not self.records.logs_replaced:
            raise ValueError(
                f"Totals cannot follow {self.records.name}, which does not log the records it replaces."
            )

    def refresh(self) -> DataFrame:
        """Apply pending changes and return each group's ``num_rows``, ``sum_<measure>`` and ``avg_<measure>``.

        The aggregate state is stored under the records version it reflects, so no change is applied twice.
        """
        store = self.records.store
        name = f"{self.records.name}_totals"
        state_version = store.last_number(name)
        records_version = self.records.version
        if state_version == records_version:
            return self._per_group(store.read(name))
        if state_version < 0:
            partials_df = self._terms(
                self.records.read().withColumn("weight", F.lit(1))
            )
        else:
            partials_df = self._terms(
                self.records.changes_after(state_version)
            ).unionByName(store.read(name))
        group_keys = [*self.keys, "magnitudes"]
        sums = {
            column: f"sum({column})"
            for column in partials_df.columns
            if column not in group_keys
        }
        state_df = summarise(
            partials_df, group_keys, keep_null_keys=True, **sums
        ).filter("num_rows > 0")
        return self._per_group(store.replace(name, state_df, records_version))

    def _terms(self, weighted_df: DataFrame) -> DataFrame:
        magnitudes = ", ".join(
            f"floor(log10(abs({name})) / {_DIGITS_PER_MAGNITUDE})"
            for name in self.measures
        )
        return self.treatment(weighted_df).selectExpr(
            *self.keys,
            f"array({magnitudes}) AS magnitudes",
            "bigint(weight) AS num_rows",
            *(
                f"IF({name} IS NULL, 0L, weight) AS count_{name}"
                for name in self.measures
            ),
            *(f"double({name}) * weight AS sum_{name}" for name in self.measures),
        )

    def _per_group(self, state_df: DataFrame) -> DataFrame:
        sums = {
            f"sum_{name}": f"sum(sum_{name}) FILTER (WHERE count_{name} > 0)"
            for name in self.measures
        }
        means = {
            f"avg_{name}": f"try_divide({sums[f'sum_{name}']}, sum(count_{name}))"
            for name in self.measures
        }
        return summarise(
            state_df,
            self.keys,
            keep_null_keys=True,
            num_rows="sum(num_rows)",
            **sums,
            **means,
        )
