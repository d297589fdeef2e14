"""Tests for deduplicating documents by ID before operators group them."""

from __future__ import annotations

from skyledger.llm.corpus import deduplicate_by_id, text_hash
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import get_physical_plan


def test_skewed_id_keeps_text_with_highest_hash(spark):
    docs = spark.range(9000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "string(id % 900) AS text"
    )
    expected_text = max(
        docs.filter("doc_id = 0").select(text_hash(), "text").collect()
    ).text

    actual = sorted(deduplicate_by_id(with_clashing_columns(docs)).collect())

    assert actual == [
        (0, expected_text),
        *((n, str(n % 900)) for n in range(9000) if n % 3),
    ]


def test_documents_with_unique_ids_are_not_shuffled(spark):
    for id_expr in ("id", "greatest(id, 1)"):
        docs = spark.range(50).selectExpr(f"{id_expr} AS doc_id", "string(id) AS text")
        assert "hashpartitioning" not in get_physical_plan(deduplicate_by_id(docs))


def test_handles_nulls_and_empty_input(spark):
    docs = table(spark, [(1, None), (1, ""), (None, "a"), (None, "b"), (2, "c")])
    assert sorted(deduplicate_by_id(docs).collect()) == [(1, ""), (2, "c")]
    assert deduplicate_by_id(docs.limit(0)).collect() == []
