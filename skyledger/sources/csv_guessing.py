"""Load CSV lines with schema inference: column names come from the headers and types from a full scan."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.csv_fields import unescape_sql
from skyledger.functions.literals import map_literal, quoted, text
from skyledger.functions.values import DECIMAL_PATTERN, INTEGER_PATTERN, strict_cast_sql
from skyledger.operators.lookups import attach_lookup
from skyledger.operators.summaries import summarise
from skyledger.sources.csv_import import with_fields
from skyledger.storage.workspace import checkpoint

# Limits on column count and column name length. Fields exceeding them are kept as strings in one map column.
TYPED_COLUMNS = 1000
LONGEST_COLUMN_NAME = 1000
OTHER_FIELDS = "#other_fields"

# Each value has a bitmask of compatible types; a column's mask is the bitwise AND over its values.
_BIGINT, _INTEGER, _DOUBLE, _DATE = 1, 2, 4, 8

# Fast path: most strings start with a letter, so check the first character before trying any regex.
_FITS = f"""
    CASE WHEN value = '' THEN NULL
         WHEN ascii(value) > ascii('9') THEN 0
         WHEN value RLIKE {text(INTEGER_PATTERN)}
         THEN {_INTEGER | _DOUBLE} + IF(try_cast(value AS BIGINT) IS NULL, 0, {_BIGINT})
         WHEN value RLIKE {text(DECIMAL_PATTERN)} THEN {_DOUBLE}
         WHEN {strict_cast_sql("value", "date")} IS NOT NULL THEN {_DATE}
         ELSE 0 END"""

_GUESSES = {_INTEGER: "integer", _DOUBLE: "double", _DATE: "date"}

# Integers that overflow bigint are stored as strings, since a double would lose precision.
_STORED_TYPES = {
    _BIGINT: "bigint",
    _INTEGER: "string",
    _DOUBLE: "double",
    _DATE: "date",
}

_LINE_KEY = ("file_id", "line_no")


@dataclass(frozen=True)
class InferredSchema:
    """Inferred types and value counts for each header field of each file."""

    lines: DataFrame
    _fields: DataFrame

    @classmethod
    def scan(cls, lines: DataFrame) -> InferredSchema:
        """Infer the schema from all lines with valid quoting and the same field count as their file's header.

        Values are aggregated by their line's field count before the join with the headers, to avoid shuffling lines.
        """
        join_keys = ["file_id", "width", "place"]
        explode_exprs = (
            "file_id",
            "size(fields) AS width",
            "posexplode(fields) AS (place, field)",
        )
        headers = with_fields(
            lines.filter("line_no = 1 AND line_text <> ''")
        ).selectExpr(*explode_exprs)
        values = (
            with_fields(lines.filter("line_no > 1"))
            .selectExpr(*explode_exprs)
            .withColumn("value", F.trim("field"))
        )
        field_stats = summarise(
            values,
            join_keys,
            keep_null_keys=True,
            fits=f"bit_and({_FITS})",
            present_count="count_if(value <> '')",
            missing_count="count_if(value = '')",
        )
        fields = headers.join(field_stats, join_keys, "left").fillna(
            0, ["present_count", "missing_count"]
        )
        return cls(
            lines,
            checkpoint(fields.withColumn("column_name", F.expr(unescape_sql("field")))),
        )

    def report(self) -> DataFrame:
        """Return each field's type per file: the first of integer, double, date or string matching all its values."""
        type_cases = " ".join(
            f"WHEN (fits & {bit}) > 0 THEN '{name}'" for bit, name in _GUESSES.items()
        )
        return self._fields.selectExpr(
            "file_id",
            "place + 1 AS field_no",
            "column_name",
            f"CASE {type_cases} ELSE 'string' END AS guessed_type",
            "present_count",
            "missing_count",
        )

    def records(self, aliases: Mapping[str, str] | None = None) -> DataFrame:
        """Return the records of all files under a merged schema with types compatible with every file.

        Names are lowercased, with non-alphanumeric characters replaced by ``_``. Fields are merged only by name,
        regardless of position; ``aliases`` can map one header name to another. Columns missing from a file are null
        for its records. If the column limit is exceeded, the fields with the most non-empty values become columns.
        """
        named_fields = self._with_table_names(aliases or {})
        agg_exprs = {
            "place": "min(place)",
            "fits": "coalesce(bit_and(fits), 0)",
            "filled": "sum(present_count)",
        }
        merged_fields = checkpoint(summarise(named_fields, ["name"], **agg_exprs))
        ranked_fields = merged_fields.filter(
            F.length("name") <= LONGEST_COLUMN_NAME
        ).orderBy(F.desc("filled"), "place", "name")
        columns = sorted(
            ranked_fields.take(TYPED_COLUMNS),
            key=lambda column: (column.place, column.name),
        )
        index_by_name = map_literal(
            {column.name: index for index, column in enumerate(columns)}, "int"
        )
        file_metadata = summarise(
            named_fields.withColumn("slot", F.try_element_at(index_by_name, "name")),
            ["file_id"],
            width="max(width)",
            num_lines="max(present_count + missing_count)",
            by_slot="map_from_entries(collect_list(struct(slot, place)) FILTER (WHERE slot IS NOT NULL))",
            others="map_from_entries(collect_list(struct(name, place)) FILTER (WHERE slot IS NULL))",
        )
        positions_expr = f"transform(sequence(0, {len(columns)}), slot -> try_element_at(by_slot, slot)) AS places"
        layouts = checkpoint(
            file_metadata.selectExpr(
                "file_id", "width", "num_lines", "others", positions_expr
            )
        )
        data_lines = attach_lookup(
            self.lines.filter("line_no > 1"), layouts, "file_id", "num_lines", "line_no"
        )
        select_exprs = [
            f"{_convert_sql(f'fields[places[{index}]]', column.fits)} AS {quoted(column.name)}"
            for index, column in enumerate(columns)
        ]
        if merged_fields.count() > len(columns):
            overflow_expr = f"transform_values(others, (name, place) -> {unescape_sql('fields[place]')})"
            select_exprs.append(f"{overflow_expr} AS {quoted(OTHER_FIELDS)}")
        return (
            with_fields(data_lines)
            .filter("size(fields) = width")
            .selectExpr(*_LINE_KEY, *select_exprs)
        )

    def _with_table_names(self, aliases: Mapping[str, str]) -> DataFrame:
        """Add output names, appending ``#<field number>`` if empty, repeated in a file or reserved for the line key."""
        alias_map = F.transform_keys(
            map_literal(aliases, "string"), lambda name, _: _normalise_header(name)
        )
        header = F.col("column_name")
        base_name = _normalise_header(
            F.coalesce(F.try_element_at(alias_map, _normalise_header(header)), header)
        )
        is_duplicate = (
            F.row_number().over(
                Window.partitionBy("file_id", base_name).orderBy("place")
            )
            > 1
        )
        suffixed_name = F.concat_ws("#", base_name, (F.col("place") + 1).cast("string"))
        needs_suffix = is_duplicate | base_name.isin("", *_LINE_KEY)
        return self._fields.withColumn(
            "name", F.when(needs_suffix, suffixed_name).otherwise(base_name)
        )


def _normalise_header(header: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(header)), r"[^\p{L}\p{N}]", "_")


def _convert_sql(field: str, fits: int) -> str:
    data_type = next(
        (name for bit, name in _STORED_TYPES.items() if fits & bit), "string"
    )
    return strict_cast_sql(
        unescape_sql(field) if data_type == "string" else f"trim({field})", data_type
    )
