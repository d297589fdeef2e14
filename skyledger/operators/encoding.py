"""Label encoding: map each string to its 0-based rank among its column's distinct values, in code point order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.literals import map_literal, quoted, text
from skyledger.operators.columns import complete_cases, stack_columns
from skyledger.operators.lookups import attach_lookup
from skyledger.operators.ordering import with_row_number
from skyledger.operators.small_tables import collect_if_small, create_inline_table
from skyledger.storage.workspace import checkpoint

CODE_SUFFIX = "_enc"

# Null categories are replaced with this placeholder before encoding.
MISSING_CATEGORY = "nan"

# Code books up to this size are inlined in the query plan; larger ones are ranked and joined as tables.
MAX_INLINE_CODES = 1024

_TABLE_SCHEMA = "column_name string, category_value string, code int, num_rows bigint"


@dataclass(frozen=True)
class CodeBook:
    """Label encodings for string columns. ``table`` has column_name, category_value, code and num_rows."""

    table: DataFrame
    sizes: Mapping[str, int]
    _inline: Mapping[str, Mapping[str, int]] | None

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> CodeBook:
        """Fit a code book for all columns at once by ranking each column's distinct values."""
        categories_df = df.withColumns({name: _category(name) for name in columns})
        counts_df = (
            stack_columns(categories_df, columns)
            .groupBy("position", "value")
            .count()
            .selectExpr(
                f"array({', '.join(map(text, columns))})[position] AS column_name",
                "value AS category_value",
                "count AS num_rows",
            )
        )
        collected_counts = collect_if_small(counts_df, MAX_INLINE_CODES)
        if collected_counts is None:
            return cls._rank_as_table(checkpoint(counts_df), columns)
        return cls.from_counts(df.sparkSession, collected_counts, columns)

    @classmethod
    def from_counts(
        cls, spark: SparkSession, counts: Sequence[tuple], columns: Sequence[str]
    ) -> CodeBook:
        """Build a code book from ``(column_name, category_value, num_rows)`` tuples on the driver."""
        entries = [
            (name, value, code, num_rows)
            for name in columns
            for code, (_, value, num_rows) in enumerate(
                sorted(entry for entry in counts if entry[0] == name)
            )
        ]
        code_book = cls._from_entries(
            create_inline_table(spark, entries, _TABLE_SCHEMA), entries, columns
        )
        return (
            code_book
            if len(entries) <= MAX_INLINE_CODES
            else replace(code_book, _inline=None)
        )

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> CodeBook:
        """Load the codes for the given columns from a stored code book table."""
        codes_df = table.filter(F.col("column_name").isin(*columns))
        entries = collect_if_small(codes_df, MAX_INLINE_CODES)
        if entries is None:
            return cls(codes_df, _count_values(codes_df, columns), None)
        return cls._from_entries(codes_df, entries, columns)

    def encode(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add ``<column>_enc`` for each column, encoding unseen categories as null.

        ``row_key`` is used to salt skewed join keys if the code book is too large to broadcast.
        """
        if self._inline is not None:
            return df.withColumns(
                {
                    name
                    + CODE_SUFFIX: F.try_element_at(
                        map_literal(codes, "int"), _category(name)
                    )
                    for name, codes in self._inline.items()
                }
            )
        for name in self.sizes:
            codes = self.table.filter(F.col("column_name") == name).selectExpr(
                "category_value AS _category",
                f"code AS {quoted(name + CODE_SUFFIX)}",
                "num_rows",
            )
            keyed_df = df.withColumn("_category", _category(name))
            df = attach_lookup(keyed_df, codes, "_category", "num_rows", row_key).drop(
                "_category"
            )
        return df

    @classmethod
    def _from_entries(
        cls, table: DataFrame, entries: Iterable[tuple], columns: Sequence[str]
    ) -> CodeBook:
        inline_codes: dict[str, dict[str, int]] = {name: {} for name in columns}
        # Spark map lookups are linear scans, so put the most frequent values first.
        for name, value, code, _ in sorted(
            entries, key=lambda entry: (-entry[3], entry[2])
        ):
            inline_codes[name][value] = code
        return cls(
            table,
            {name: len(codes) for name, codes in inline_codes.items()},
            inline_codes,
        )

    @classmethod
    def _rank_as_table(cls, counts: DataFrame, columns: Sequence[str]) -> CodeBook:
        cardinalities = _count_values(counts, columns)
        offsets = {
            name: 1 + sum(cardinalities[other] for other in columns if other < name)
            for name in columns
        }
        code = F.col("position") - map_literal(offsets, "bigint")[F.col("column_name")]
        ranked_df = with_row_number(
            counts, ["column_name", "category_value"], "position"
        )
        table = ranked_df.select(
            "column_name", "category_value", code.cast("int").alias("code"), "num_rows"
        )
        return cls(checkpoint(table), cardinalities, None)


def encoded_column_names(columns: Sequence[str]) -> list[str]:
    """Return the encoded column name for each input column."""
    return [name + CODE_SUFFIX for name in columns]


def dummy_encode(df: DataFrame, variables: Sequence[str], row_key: str) -> DataFrame:
    """Dummy-encode complete cases in sparse form: the level and nonzero ``design_column`` per row and variable.

    Design columns are numbered from 1, by variable and then by level. The first (reference) level has no column.
    """
    complete_df = complete_cases(df, variables)
    code_book = CodeBook.learn(complete_df, variables)
    stack_args, column_offset = [], 0
    for name in variables:
        stack_args.append(
            f"{text(name)}, {quoted(name)}, nullif({quoted(name + CODE_SUFFIX)}, 0) + {column_offset}"
        )
        column_offset += max(code_book.sizes[name] - 1, 0)
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (variable, level_name, design_column)"
    return code_book.encode(complete_df, row_key).selectExpr(quoted(row_key), stack_sql)


def _category(column: str) -> Column:
    return F.expr(f"coalesce({quoted(column)}, {text(MISSING_CATEGORY)})")


def _count_values(table: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    counts = dict(table.groupBy("column_name").count().collect())
    return {name: counts.get(name, 0) for name in columns}
