"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import bwt
from skyledger.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import collect_by_id, generate_text, table, with_clashing_columns
from tests.support.compare import get_physical_plan


def compute_expected_removals(
    texts: dict[int, str | None], window_size: int = 50
) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + window_size]
            for offset in range(len(data) - window_size + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + window_size] = b"x" * window_size
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
        )
    return result


def collect_actual_removals(result) -> dict[int, tuple]:
    return {
        doc_id: (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for doc_id, row in collect_by_id(result).items()
    }


@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=60), min_size=1, max_size=5),
    st.integers(1, 60),
)
def test_bwt_merge_sorts_rotations_and_computes_common_prefix_lengths(shards, depth):
    transforms, starts = zip(
        *(
            bwt.transform(np.frombuffer(shard.encode(), np.uint8), depth)
            for shard in shards
        )
    )
    interleave = bwt.merge(transforms, depth)
    rotations = [
        (shard * 61)[offset : offset + depth]
        for shard, offsets in zip(shards, starts)
        for offset in offsets
    ]
    merged = list(bwt.apply_interleave(np.array(rotations, object), interleave.shards))
    assert merged == sorted(rotations)
    assert list(interleave.common_prefixes) == [
        len(os.path.commonprefix(pair)) for pair in zip(["", *merged], merged)
    ]


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(50, 2**18), (50, 300), (11, 100), (1, 2**18)]
)
def test_matches_brute_force_window_search(spark, length, anchor_bytes):
    rng = random.Random(length)
    passages = [generate_text(rng, rng.randint(3, 120)) for _ in range(25)] + [
        "ab" * 200,
        "é" * 70,
    ]

    def generate_document(doc_id: int) -> str:
        parts = [
            (
                rng.choice(passages)[rng.randint(0, 9) :]
                if rng.random() < 0.5
                else generate_text(rng, 8)
            )
            for _ in range(5)
        ]
        return passages[0] if doc_id % 3 == 0 else "".join(parts[: rng.randint(0, 5)])

    texts = {
        doc_id: generate_document(doc_id)
        for doc_id in rng.sample(range(-300, 300), 200)
    }
    result = remove_duplicate_substrings(
        table(spark, texts.items()),
        length,
        shard_bytes=15_000,
        anchor_bytes=anchor_bytes,
    )
    assert collect_actual_removals(result) == compute_expected_removals(texts, length)


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 50_000)
    window = "".join(rng.choices("abcdefgh", k=50))
    texts = {
        1: None,
        2: "",
        3: window[:25],
        4: window[25:],
        5: window * 2,
        6: window,
        7: window[:49],
        8: f"{window}{window}!",
    }
    texts |= {
        9: long_text,
        10: long_text[:100_000] + "#" + long_text[100_000:],
        11: "z" * 90_000,
        12: "z" * 50,
        13: "\x00" * 60,
    }
    rows = [
        *texts.items(),
        (9, long_text),
        (None, window),
        (14, "same size"),
        (14, "SAME SIZE"),
    ]
    result = remove_duplicate_substrings(with_clashing_columns(table(spark, rows)))
    actual = collect_actual_removals(result)
    assert actual.pop(14)[:2] == (9, [])
    assert actual == compute_expected_removals(texts)
    assert (
        get_physical_plan(result).partition("Initial Plan")[0].count("ReusedExchange")
        >= 2
    )


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_empty_table_and_null_text(spark, texts):
    assert collect_actual_removals(
        remove_duplicate_substrings(table(spark, texts.items()))
    ) == compute_expected_removals(texts)
