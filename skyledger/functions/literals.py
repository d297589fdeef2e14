"""Quote identifiers and build escaped literals for Spark SQL.

Expressions that are repeated over many columns are built as SQL strings: the JVM parses each in one
call, whereas the Column API makes several calls per operator.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from numbers import Integral
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a SQL string literal. Dollar signs are escaped to prevent Spark variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def number(value: float | None) -> str:
    """Return a numeric SQL literal that round-trips exactly: a bigint for integers, otherwise a double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(value, Integral):
        return f"({value}L)"
    if not math.isfinite(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"({float(value)!r}D)"


def array_literal(values: Iterable[Any], data_type: str) -> Column:
    """Build a single array literal from any number of values. Values that do not match the type cause an error."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type, {"mode": "FAILFAST"})


def map_literal(entries: Mapping[str, Any], value_type: str) -> Column:
    """Build a map literal from a dict. Keys are passed as an array because the JSON parser rejects long field names."""
    return F.map_from_arrays(
        array_literal(entries, "array<string>"),
        array_literal(entries.values(), f"array<{value_type}>"),
    )
