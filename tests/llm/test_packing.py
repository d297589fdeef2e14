"""Tests for best-fit bin packing against brute force, and for the invariants of a packed corpus."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.packing import Piece, pack_best_fit, pack, build_packing_items
from tests.llm.support import table, with_clashing_columns

ITEM_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
TOKEN_CODES = st.none() | st.integers(0, 3)


@given(
    st.lists(
        st.builds(Piece, st.integers(1, 10), TOKEN_CODES, TOKEN_CODES), max_size=40
    ),
    st.sampled_from([None, 1, 2, 3]),
)
def test_assigns_each_piece_to_fullest_compatible_bin(pieces, max_per_source):
    bins: list[list[Piece]] = []

    def get_bin_load(bin_id: int) -> int:
        return sum(other.size for other in bins[bin_id])

    def can_place(bin_id: int, piece: Piece) -> bool:
        same_source_count = sum(
            other.source == piece.source
            for other in bins[bin_id]
            if other.source is not None
        )
        clusters = {other.cluster for other in bins[bin_id]} - {None}
        return (
            get_bin_load(bin_id) + piece.size <= 10
            and same_source_count != max_per_source
            and piece.cluster not in clusters
        )

    for piece, placement in zip(
        pieces, pack_best_fit(pieces, 10, max_per_source), strict=True
    ):
        bins = [*filter(None, bins), []]
        bin_id = max(
            (bin_id for bin_id in range(len(bins)) if can_place(bin_id, piece)),
            key=get_bin_load,
        )
        assert placement == (bin_id, get_bin_load(bin_id))
        bins[bin_id].append(piece)


def test_packing_skewed_corpus_is_lossless_dense_and_deterministic(spark):
    rng = random.Random(7)
    sizes = [1 + int(rng.expovariate(1 / 60)) for _ in range(3000)]
    rows = [
        (n, "hot" if n % 3 == 0 else f"s{n % 11}", n if n % 4 else 0, size)
        for n, size in enumerate(sizes)
    ]
    items = table(spark, rows, ITEM_SCHEMA)

    packed = (
        pack(items, 128, lane_pieces=900).orderBy("bin_id", "bin_offset").toPandas()
    )

    bins = packed.groupby("bin_id")
    documents = packed.sort_values("token_start").groupby("doc_id")
    assert documents.n_tokens.sum().tolist() == [row[3] for row in rows]
    assert (
        documents.n_tokens.cumsum().sort_index() == packed.token_start + packed.n_tokens
    ).all()
    assert (packed.token_start % 128 == 0).all()
    assert (bins.n_tokens.cumsum() == packed.bin_offset + packed.n_tokens).all()
    assert (
        bins.n_tokens.transform("sum") == packed.bin_tokens
    ).all() and packed.bin_tokens.max() == 128
    assert not packed.duplicated(["bin_id", "source"]).any()
    assert not packed[packed.doc_id % 4 == 0].bin_id.duplicated().any()
    assert packed.n_tokens.sum() > 0.95 * 128 * len(bins)
    assert packed.equals(
        pack(items.repartition(5), 128, lane_pieces=900)
        .orderBy("bin_id", "bin_offset")
        .toPandas()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", None),
        (3, "x y", None),
        (4, "x y", None),
        (5, "z", None),
        (5, "z", None),
    ]
    rows += [(None, "x", "a"), (6, "w " * 200_000, "a"), (6, "shorter", "a")]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id long, text string, source string")
    )

    actual = (
        pack(build_packing_items(docs), 100_000)
        .orderBy("doc_id", "token_start")
        .drop("source")
        .collect()
    )

    assert actual == [
        (1, 0, 0, None, None, None),
        (2, 0, 0, None, None, None),
        (3, 0, 2, 2, 0, 3),
        (4, 0, 2, 3, 0, 2),
        (5, 0, 1, 2, 2, 3),
        (6, 0, 100_000, 0, 0, 100_000),
        (6, 100_000, 100_000, 1, 0, 100_000),
    ]


def test_supports_custom_tokenizer_and_clusters(spark):
    docs = table(
        spark,
        [(1, "abc", "a"), (2, "de", "b"), (3, "f", "c")],
        "doc_id long, text string, source string",
    )
    items = build_packing_items(
        docs, docs.doc_id % 2, lambda texts: list(map(len, texts.to_pylist()))
    )
    packed = pack(items, 9).select("doc_id", "n_tokens", "bin_tokens")
    assert sorted(packed.collect()) == [(1, 3, 5), (2, 2, 5), (3, 1, 1)]


def test_handles_empty_input_and_rejects_invalid_capacity(spark):
    assert pack(table(spark, [], ITEM_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack(table(spark, [], ITEM_SCHEMA), capacity=0)
