"""Move small results between Spark and the driver: fitted parameters, dictionaries and hard-coded lookup tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.literals import quoted

MAX_FETCHED_TEXT_BYTES = 32 * 2**20


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame in row order. NaN and infinities mark undefined values and become null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, map(_non_finite_to_none, row), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if they exceed ``max_rows`` or ``MAX_FETCHED_TEXT_BYTES`` of string data.

    The size check itself stays within both limits, because it fetches only the length of oversized rows.
    """
    length_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0L)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    length_sql = " + ".join(length_exprs) or "0"
    content_sql = (
        f"IF({length_sql} <= {MAX_FETCHED_TEXT_BYTES // max_rows}, struct(*), NULL)"
    )
    probes = (
        df.selectExpr(f"{length_sql} AS length", f"{content_sql} AS content")
        .limit(max_rows + 1)
        .collect()
    )
    if (
        len(probes) > max_rows
        or sum(probe.length for probe in probes) > MAX_FETCHED_TEXT_BYTES
    ):
        return None
    rows = [probe.content for probe in probes]
    return df.collect() if None in rows else rows


def _non_finite_to_none(value: Any) -> Any:
    return None if isinstance(value, float) and not math.isfinite(value) else value
