"""Tests for exact deduplication with the digest index: within a batch, across batches and across sessions."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq

from skyledger.llm.exact_dedup import DigestIndex
from tests.llm.support import collect_by_id, table, with_clashing_columns
from tests.support.compare import get_physical_plan


def test_keeps_largest_id_among_duplicates(spark, tmp_path):
    long_text = "é" * 300_000
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "A"),
        (4, "a "),
        (5, None),
        (-6, ""),
        (7, long_text),
        (8, long_text),
        (None, "a"),
    ]
    actual = (
        DigestIndex(spark, str(tmp_path))
        .add(with_clashing_columns(table(spark, rows)))
        .collect()
    )
    assert sorted(row[:4] for row in actual) == [
        (-6, 5, 2, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
    ]
    assert all(
        row.text_sha256
        == hashlib.sha256((dict(rows)[row.doc_id] or "").encode()).hexdigest()
        for row in actual
    )


def test_reopened_index_appends_only_new_texts(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        table(spark, [(1, "old"), (2, "older")])
    )
    for catalog_table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    index = DigestIndex(spark, str(tmp_path), buckets=7)
    for _ in range(2):
        actual = collect_by_id(
            index.add(table(spark, [(10, "old"), (11, "new"), (12, "new")]))
        )
        assert [(actual[n].keep_id, actual[n].kept) for n in sorted(actual)] == [
            (1, False),
            (12, False),
            (12, True),
        ]
        assert sorted(row.keep_id for row in index.entries().collect()) == [1, 2, 12]
    assert index.buckets == 3
    assert index.add(table(spark, [])).collect() == []


def test_index_is_sorted_and_not_shuffled(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(table(spark, [(n, str(n)) for n in range(200)]))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 3 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    plan = get_physical_plan(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
