"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.small_tables import create_inline_table

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "on", "ix", "bu", "dra", "ñe")

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key",
    "digest",
    "version",
    "place",
    "line",
    "lines",
    "shard",
    "salt",
    "count",
    "score",
    "label",
    "kept",
    "gone",
    "n_tokens",
    "component_id",
    "keep_id",
    "original",
    "a.b",
)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from the rows."""
    return create_inline_table(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    rng: random.Random, count: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate random sentences with ``count`` words in total."""
    tokens = words(rng, count, syllables)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )
