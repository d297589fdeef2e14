"""Parse CSV lines with a header using a declared schema, accounting for every line."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.csv_fields import has_field_count, split_fields, unescape_sql
from skyledger.functions.literals import quoted, text
from skyledger.functions.values import strict_cast_sql


@dataclass(frozen=True)
class CsvLayout:
    """The expected ``header`` line and the name and type of each field, by position.

    Only empty fields are treated as missing, unless ``null_tokens`` lists additional values such as ``None``.
    """

    header: str
    types: Mapping[str, str]
    null_tokens: Collection[str] = ()

    def records(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse lines into typed records. Values that fail to cast become null; the record is not dropped."""
        valid_df = with_fields(lines.filter("line_no <> 1")).filter(
            f"size(fields) = {len(self.types)}"
        )
        columns = []
        for index, (name, data_type) in enumerate(self.types.items()):
            field = (
                unescape_sql(f"fields[{index}]")
                if data_type == "string"
                else f"fields[{index}]"
            )
            if self.null_tokens:
                field = f"IF({field} IN ({', '.join(map(text, self.null_tokens))}), NULL, {field})"
            columns.append(f"{strict_cast_sql(field, data_type)} AS {quoted(name)}")
        return valid_df.selectExpr(*map(quoted, keep), *columns)

    def faults(self, lines: DataFrame) -> DataFrame:
        """Return unexpected headers and blank or malformed lines, each with the first matching rejection reason."""
        num_fields = len(self.types)
        reason = f"""
            CASE WHEN line_no = 1 THEN IF(line_text = {text(self.header)}, NULL, 'unexpected_header')
                 WHEN trim(line_text) = '' THEN 'blank'
                 WHEN fields IS NULL THEN 'bad_quoting'
                 WHEN size(fields) < {num_fields} THEN 'too_few_fields'
                 WHEN size(fields) > {num_fields} THEN 'too_many_fields' END"""
        field_count = "IF(reason IN ('too_few_fields', 'too_many_fields'), size(fields), NULL) AS field_count"
        candidates_df = lines.filter(
            (F.col("line_no") == 1) | ~has_field_count("line_text", num_fields)
        )
        invalid_df = (
            with_fields(candidates_df)
            .withColumn("reason", F.expr(reason))
            .filter("reason IS NOT NULL")
        )
        return invalid_df.selectExpr(
            "file_id", "line_no", "reason", field_count, "line_text"
        )

    def header_differences(self, lines: DataFrame) -> DataFrame:
        """Return the field positions where each file's header differs from the expected header.

        A name is null if its header has no field at that position. A header with invalid quoting has no fields.
        """
        expected = f"array({', '.join(map(text, self.header.split(',')))})"
        names = (
            f"struct(wanted AS expected_name, {unescape_sql('found')} AS found_name)"
        )
        pairs = f"zip_with({expected}, coalesce(fields, array()), (wanted, found) -> {names})"
        return (
            with_fields(
                lines.filter(f"line_no = 1 AND line_text <> {text(self.header)}")
            )
            .selectExpr("file_id", f"posexplode({pairs}) AS (place, names)")
            .selectExpr("file_id", "place + 1 AS field_no", "names.*")
            .filter("expected_name IS DISTINCT FROM found_name")
        )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array column."""
    # The generator blocks predicate pushdown; with a plain column, Spark would split each line again in the filter.
    return lines.withColumn(
        "fields", F.explode_outer(F.array(split_fields("line_text")))
    )
