"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

import pytest

from skyledger.llm.line_dedup import dedup_lines
from tests.llm.support import (
    CLASHING_NAMES,
    collect_by_id,
    generate_text,
    table,
    with_clashing_columns,
)


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def expected_texts(texts: list[str], max_edits: int) -> list[str]:
    seen_lines, result = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                within_edit_distance(line, other, max_edits) for other in seen_lines
            ):
                retained_lines.append(line)
            if line.strip():
                seen_lines.append(line)
        result.append("\n".join(retained_lines))
    return result


def apply_random_edits(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀", " "])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(("edits", "longest"), [(0, 30), (1, 12), (1, 700), (2, 14)])
def test_matches_brute_force(spark, edits, longest):
    rng = random.Random(longest)
    base_lines = [
        "".join(rng.choices("abcé ", k=rng.randint(1, longest))) for _ in range(40)
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines))
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(90)
    ]
    actual = collect_by_id(
        dedup_lines(table(spark, enumerate(texts, start=-20)), edits)
    )
    assert [actual[n].text for n in sorted(actual)] == expected_texts(texts, edits)


def test_removes_near_duplicate_with_edit_at_any_position(spark):
    rng, pairs = random.Random(2), []
    for length in (7, 8, 9, 21):
        for pos in range(length + 1):
            for replacement, num_replaced in (("#", 0), ("#", 1), ("", 1)):
                line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöü", k=length))
                pairs.append(
                    f"{line}\n{line[:pos]}{replacement}{line[pos + num_replaced :]}"
                )
    assert {
        tuple(row.removed_lines)
        for row in dedup_lines(table(spark, enumerate(pairs))).collect()
    } == {(1,)}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "\n \n"),
        (5, "twice\n\ntwice"),
        (5, "twice\n\ntwice"),
        (None, "x"),
    ]
    rows += [
        (6, long_text),
        (7, f"{long_text[:9000]}#{long_text[9000:]}\nown line"),
        (8, "first text"),
        (8, "twice\nsecond"),
    ]
    result = dedup_lines(
        with_clashing_columns(table(spark, rows)).selectExpr("*", "'old' AS n_lines")
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CLASHING_NAMES,
        "n_lines",
        "removed_lines",
    ]
    actual = result.collect()
    assert sorted(
        (row.doc_id, row.text, row.n_lines, row.removed_lines) for row in actual
    ) == [
        (1, None, 0, []),
        (2, "", 0, []),
        (3, "\n \n", 0, []),
        (4, "\n \n", 0, []),
        (5, "twice\n", 2, [2]),
        (5, "twice\n", 2, [2]),
        (6, long_text, 1, []),
        (7, "own line", 2, [0]),
        (8, "first text", 1, []),
        (8, "second", 2, [0]),
    ]
    assert {row[name] for row in actual for name in CLASHING_NAMES} == {"extra"}


def test_handles_empty_input(spark):
    assert dedup_lines(table(spark, [])).collect() == []
