"""Tests for importance resampling: quality filtering of unlabelled synthetic text and weight-proportional sampling."""

from __future__ import annotations

import math
import random

from pytest import approx

from skyledger.llm.quality import compute_importance_weights, resample
from tests.llm.support import (
    collect_by_id,
    generate_text,
    table,
    with_clashing_columns,
    words,
)


def generate_low_quality_text(rng: random.Random) -> str:
    tokens = words(rng, 80)
    return rng.choice(
        [
            " | ".join(tokens),
            "?? ".join(tokens).upper(),
            " ".join(f"{word} " * 9 for word in tokens[:9]),
        ]
    )


def test_keeps_unlabelled_prose_and_drops_low_quality_text(spark):
    rng = random.Random(8)
    texts = {
        n: (
            generate_low_quality_text(rng)
            if n % 4 == 0
            else generate_text(rng, rng.randint(20, 200))
        )
        for n in range(400)
    }
    weights = compute_importance_weights(
        table(spark, texts.items()), spark.range(1, 400, 4).toDF("doc_id")
    )

    assert {
        n for n, row in collect_by_id(resample(weights)).items() if not row.kept
    } == set(range(0, 400, 4))
    assert resample(weights, k=17).filter("kept").count() == 17


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(9)
    docs = table(spark, [(n, generate_text(rng, 90)) for n in range(200)])
    assert (
        resample(compute_importance_weights(docs, docs, max_targets=50))
        .filter("NOT kept")
        .isEmpty()
    )


def test_short_low_quality_text_does_not_outrank_long_prose(spark):
    typical_rows = [(n, 300, 60.0) for n in range(100)]
    long_atypical_rows = [(n, 5000, -500.0) for n in range(100, 110)]
    short_low_quality_rows = [(n, 6, -40.0) for n in range(110, 120)]
    rows = [*typical_rows, *long_atypical_rows, *short_low_quality_rows]

    resampled = resample(
        table(spark, rows, "doc_id long, n_words long, log_weight double")
    )

    assert set(collect_by_id(resampled.filter("kept"))) == set(range(110))


def test_samples_documents_in_proportion_to_weights(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", "1L AS n_words", f"id % 2 * {math.log(3)}D AS log_weight"
    )
    samples = [
        set(collect_by_id(resample(df, k=1500).filter("kept")))
        for df in (weights, weights.repartition(7))
    ]
    assert samples[0] == samples[1]
    assert sum(n % 2 for n in samples[0]) / 1500 == approx(0.75, abs=0.04)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(10), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, "Ka lo."),
        (5, "Ka lo."),
        (None, "x"),
    ]
    docs = with_clashing_columns(table(spark, rows))
    targets = table(spark, [(4,), (4,), (None,), (99,)], "doc_id long")

    actual = (
        resample(compute_importance_weights(docs, targets)).orderBy("doc_id").collect()
    )

    assert [
        (row.doc_id, row.n_words, row.log_weight is None, row.kept) for row in actual
    ] == [
        *((n, 0, True, False) for n in (1, 2, 3)),
        (4, 100_000, False, True),
        *[(5, 2, False, True)] * 2,
    ]
    assert {
        row.log_weight
        for row in compute_importance_weights(docs, targets.limit(0)).collect()
    } == {None, 0.0}
    assert resample(compute_importance_weights(docs.limit(0), targets)).collect() == []
