"""Tests for greedy string tiling against brute force, and for leak detection in synthetic documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.decontamination import contamination_report, find_leaks
from skyledger.llm.text import mix_bits
from skyledger.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    collect_by_id,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_tiles(
    item: list[int], text: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == text[text_start : text_start + length]
                ):
                    (
                        item[item_start : item_start + length],
                        text[text_start : text_start + length],
                    ) = [-1] * length, [-2] * length
                    tiles.append((item_start, text_start, length))
    return tiles


@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, text, min_match):
    assert find_greedy_tiles(
        mix_bits(np.array(item)), mix_bits(np.array(text)), min_match
    ) == brute_force_tiles(item, text, min_match)


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_detects_full_reordered_and_partial_leaks(spark, block_bytes):
    rng = random.Random(6)
    item = words(rng, 40)
    other_item_text = generate_text(rng, 60)

    def embed_in_text(*passages: list[str]) -> str:
        return " ".join(
            f"{generate_text(rng, 12)} # {' '.join(passage)} §" for passage in passages
        )

    texts = {
        1: embed_in_text(item),
        2: embed_in_text(item[30:], item[:10], item[20:30], item[10:20]),
        3: "“" + ",\n".join(item).upper() + "”",
        4: embed_in_text(item[:10], item[20:30]),
        5: embed_in_text(item[:12], item[20:27]),
        6: embed_in_text(*[item[:8]] * 9),
        7: embed_in_text(*(item[start : start + 3] for start in range(0, 40, 3))),
        8: f"{generate_text(rng, 80_000)} {other_item_text} {embed_in_text(item)}",
        9: None,
        10: "",
        11: "la la la la",
        12: embed_in_text(item[5:18]),
    }
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, other_item_text),
        (3, None),
        (4, ""),
        (5, "la la"),
        (None, "la " * 9),
    ]
    docs = with_clashing_columns(
        table(spark, [*texts.items(), (1, texts[1]), (None, texts[1])])
    )

    leaks = find_leaks(
        docs,
        with_clashing_columns(table(spark, items, ITEM_SCHEMA)),
        block_bytes=block_bytes,
    )

    expected_leaks = {
        1: (1.0, [1]),
        2: (1.0, [1]),
        3: (1.0, [1]),
        4: (0.5, [1]),
        8: (1.0, [1, 2]),
        12: (0.325, [1]),
    }
    report = collect_by_id(contamination_report(docs, leaks))
    assert {n: row[1:] for n, row in report.items()} == {
        n: (n in expected_leaks, *expected_leaks.get(n, (0, []))) for n in texts
    }
    assert leaks.filter("doc_id = 2").first().tiles == [
        (0, 34, 10),
        (10, 78, 10),
        (20, 56, 10),
        (30, 12, 10),
    ]


def test_empty_input_has_no_leaks(spark):
    docs = table(spark, [(1, "a b c d")])
    items = table(spark, [(1, "a b c d")], ITEM_SCHEMA)
    assert (
        find_leaks(docs.limit(0), items).collect()
        == find_leaks(docs, items.limit(0)).collect()
        == []
    )
