"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import jaccard_join
from skyledger.llm.components import connected_components
from skyledger.llm.families import schedule
from skyledger.llm.jaccard_join import jaccard_classes
from skyledger.llm.partenum import PartEnum
from skyledger.llm.text import mix_bits
from tests.llm.support import collect_by_id, table, with_clashing_columns, words


def expected_classes(
    texts: dict[int, str | None], threshold_pct: int = 80, shingle_size: int = 5
) -> dict[int, tuple]:
    def extract_shingles(text: str | None) -> set:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(1, len(tokens) - shingle_size + 1))
        } - {()}

    shingle_sets = {n: extract_shingles(text) for n, text in texts.items()}
    components = {n: {n} for n in texts}
    degrees = Counter()
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            degrees.update([left_id, right_id])
            components.update(
                dict.fromkeys(
                    merged := components[left_id] | components[right_id], merged
                )
            )
    return {n: (n, len(shingle_sets[n]), min(components[n]), degrees[n]) for n in texts}


def mutate_text(rng: random.Random, base: list[str]) -> str:
    tokens = (
        base[: rng.randint(len(base) * 3 // 4, len(base))]
        if rng.random() < 0.4
        else list(base)
    )
    for _ in range(rng.randint(0, len(base) // 40)):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("percent", "size", "count_links"), [(80, 5, True), (80, 5, False), (55, 2, True)]
)
def test_matches_brute_force_when_candidate_groups_span_many_blocks(
    spark, percent, size, count_links
):
    rng = random.Random(percent)
    bases = [words(rng, count) for count in (6, 12, 20, 21, 29, 44, 67, 105, 160, 400)]
    boilerplate = " ".join(words(rng, 60))
    texts = [
        mutate_text(rng, bases[7] if n % 3 == 0 else rng.choice(bases))
        for n in range(330)
    ]
    texts += [
        f"{boilerplate} {' '.join(words(rng, rng.randint(1, 40)))}" for _ in range(60)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    settings = {
        "count_links": count_links,
        "shard_bytes": 20_000,
        "block_shingles": 3000,
    }

    actual = collect_by_id(
        jaccard_classes(table(spark, texts.items()), percent / 100, size, **settings)
    )

    assert actual == {
        n: row[: 3 + count_links]
        for n, row in expected_classes(texts, percent, size).items()
    }


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    rng, texts, schedules = random.Random(3), {}, []
    base = words(rng, 200)
    for n in range(400):
        edit_positions = set(rng.sample(range(200), n % 8))
        texts[n] = " ".join(
            f"own{n}" if pos in edit_positions else word
            for pos, word in enumerate(base)
        )

    def record_schedule(*args):
        schedules.append(schedule(*args))
        return schedules[-1]

    monkeypatch.setattr(jaccard_join, "schedule", record_schedule)

    actual = collect_by_id(
        jaccard_classes(
            table(spark, texts.items()), count_links=False, block_shingles=3000
        )
    )

    assert actual == {n: row[:3] for n, row in expected_classes(texts).items()}
    assert schedules[0].seats.count() < len(texts)


def test_handles_edge_case_rows(spark):
    long_tokens = words(random.Random(1), 60_000)
    boundary_tokens = [f"w{n}" for n in range(14)]
    texts = {
        1: None,
        2: "",
        3: " \t\n",
        4: " \t\n",
        5: "a b",
        6: "A\x0b\r B ",
        7: "a b c",
        8: "É",
        9: "é",
    }
    texts |= {
        10: "a\xa0b",
        11: " ".join(long_tokens),
        12: " ".join(long_tokens[5000:]),
        13: " ".join(boundary_tokens),
        14: " ".join(boundary_tokens[:12]),
    }
    texts |= {
        15: " ".join(boundary_tokens[3:]),
        16: "x " * 9,
        17: "x " * 5,
        18: "x " * 4,
        2**63 - 1: "a b",
    }
    rows = [
        *texts.items(),
        (13, texts[13]),
        (None, "a b"),
        (20, "one text"),
        (20, "another text"),
    ]
    actual = collect_by_id(jaccard_classes(with_clashing_columns(table(spark, rows))))
    assert {n: tuple(row) for n, row in actual.items()} == expected_classes(
        texts | {20: "one text"}
    )
    assert (actual[14].component_id, actual[15].component_id) == (13, 15)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert jaccard_classes(table(spark, rows)).collect() == [(1, 0, 1, 0)] * len(rows)


@given(
    st.integers(1, 900),
    st.floats(0, 1),
    st.sampled_from(["0.5", "0.8", "0.95", "1"]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_join_key_regardless_of_frequencies(
    overlap, split_ratio, threshold, seed
):
    scheme = PartEnum(Fraction(threshold))
    elements = mix_bits(np.arange(int(overlap / scheme.threshold)) + seed)
    left_only_count = round(split_ratio * (len(elements) - overlap))

    def get_join_keys(members: np.ndarray) -> set[int]:
        band_signatures = [
            (scheme.signatures(members, band), band)
            for band in scheme.bands(len(members))
        ]
        join_keys = [
            scheme.meeting_points(signatures, 2 + signatures % 5, len(members), band)
            for signatures, band in band_signatures
        ]
        return set(np.concatenate(join_keys))

    assert get_join_keys(elements[: left_only_count + overlap]) & get_join_keys(
        elements[left_only_count:]
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100, 200), 100)
    edges = [*zip(path, path[1:]), *((n, 50) for n in range(1, 50)), (7, 50), (60, 60)]
    actual = dict(connected_components(table(spark, edges, "a long, b long")).collect())
    assert actual == dict.fromkeys(path, 100) | dict.fromkeys(range(1, 51), 1)
