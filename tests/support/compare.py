"""Compare Spark results with expected rows and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from tests.support.invented import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    assert_rows_match_sql(result.dtypes, result.collect(), sql, data_dir)


def assert_rows_match_sql(
    dtypes: list[tuple[str, str]], rows: list[Row], sql: str, data_dir: str
) -> None:
    """Run the :func:`assert_matches_sql` checks on rows that have already been collected."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert dtypes == list(zip(expected.columns, types))
        assert_same_rows(rows, expected.fetchall())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, with floats within ``tolerance`` (relative or absolute)."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(
            matches
        ), f"column {matches.index(False)} of {actual_row} differs from {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_subplans(df: DataFrame) -> list[str]:
    """Return the subplan rooted at each shuffle exchange as a string. Adaptive query execution must be disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    subplans = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            subplans.append(node.toString())
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
    return subplans


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    )
