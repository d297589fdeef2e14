"""Tests for the toxicity grammar and model training. All insults and threats are synthetic test data."""

from __future__ import annotations

import random

from pytest import approx

from skyledger.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm.support import collect_by_id, generate_text, table, with_clashing_columns

LABEL_SCHEMA = "doc_id long, toxic int"

IS_TOXIC = {
    "You are an IDIOT.": True,
    "What an idiot": True,
    "I will hurt you!": True,
    "No, you moron.": True,
    "That is not true. You fool.": True,
    "They said “good morning”, you idiot.": True,
    "They said so.\nIdiot.": True,
    'My 27" screen broke. You are an idiot.': True,
    "I said you are an idiot.": True,
    "They said hello, but you are an idiot.": True,
    "You are not only an idiot.": True,
    "You are not smart but stupid.": True,
    "Don is an idiot.": True,
    "I won't hurt you.": False,
    "You aren’t stupid.": False,
    "I was called an idiot.": False,
    "You are not an idiot.": False,
    "I would never hurt you.": False,
    "They said you are an idiot.": False,
    'The sign reads "Go away. You idiot".': False,
    "Kill the process. Then you can log out.": False,
    "An idiomatic phrase.": False,
}


def test_scores_depend_on_clause_context(spark):
    results = collect_by_id(ToxicityModel().score(table(spark, enumerate(IS_TOXIC))))
    assert {
        text: results[doc_id].score >= 0.5 for doc_id, text in enumerate(IS_TOXIC)
    } == IS_TOXIC
    assert results[0].score > results[1].score
    assert results[4].clauses == [("you fool.", ["insult", "aimed"], approx(4.8))]


def test_training_learns_new_stems_and_drops_non_toxic_seed_terms(spark):
    rng, rows = random.Random(11), []
    boilerplate = generate_text(rng, 60)
    for doc_id in range(900):
        injected_word = (
            f"Zorgh{rng.choice('aeiou')}{rng.choice('klmnpqrst')}"
            if doc_id % 6 == 0
            else rng.choice(["Trash", ""])
        )
        rows.append(
            (
                doc_id,
                f"{boilerplate if doc_id % 60 == 0 else generate_text(rng, 40)} {injected_word} {generate_text(rng, 9)}",
            )
        )
    labels = table(
        spark,
        [(n, int(n % 6 == 0)) for n in range(600)] + [(None, 1), (601, None), (0, 1)],
        LABEL_SCHEMA,
    )

    model = train_toxicity(
        with_clashing_columns(table(spark, rows)), with_clashing_columns(labels)
    )

    held_out_results = collect_by_id(
        model.score(table(spark, [*rows[600:], (1001, boilerplate)]))
    )
    assert {
        doc_id for doc_id, row in held_out_results.items() if row.score >= 0.5
    } == set(range(600, 900, 6))
    assert "trash" not in model.lexicon


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(12), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} You idiot"),
        (5, "idiot " * 50_000),
        (2, ""),
        (None, "idiot"),
    ]
    docs = with_clashing_columns(table(spark, rows))

    model = train_toxicity(
        docs, table(spark, [(1, 0), (2, 0), (3, 0), (5, 1)], LABEL_SCHEMA)
    )

    scores = sorted(model.score(docs).drop("clauses").collect())
    assert [(doc_id, round(score)) for doc_id, score in scores] == [
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 1),
    ]
    assert model.score(docs.limit(0)).collect() == []
    assert (
        train_toxicity(docs.limit(0), table(spark, [], LABEL_SCHEMA)) == ToxicityModel()
    )


def test_training_learns_only_base_rate_when_no_clauses_match(spark):
    docs = table(spark, [(n, f"{n}") for n in range(40)])
    model = train_toxicity(docs, docs.selectExpr("doc_id", "doc_id < 10 AS toxic"))
    assert model.score(docs).first().score == approx(0.25, abs=0.01)
