"""Tests for the CRF against brute-force enumeration, and for language identification on held-out synthetic text."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from skyledger.llm.crf import (
    SequenceBatch,
    Features,
    LinearChainCRF,
    compute_forward_messages,
)
from skyledger.llm.language_id import train_language_model
from tests.llm.support import collect_by_id, generate_text, table, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren", "tu", "on"),
    "bb": ("schä", "pf", "ung", "ei", "ka", "on"),
    "cc": ("да", "ни", "во", "ж"),
}


def test_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    crf = LinearChainCRF.blank(3)
    crf.emissions += rng.normal(0, 0.2, crf.emissions.shape)
    crf.transitions += rng.normal(0, 1, (3, 3))
    features = Features.of(pa.array(["ab", "größe", "x"]), np.arange(3))
    token_ids = np.array([0, 1, 2, 1, 0])
    feature_ids = [
        np.append(
            features.ngrams[:, slice(*features.bounds[n : n + 2])],
            features.wholes[:, n],
        )
        for n in token_ids
    ]
    paths = np.array(list(product(range(3), repeat=5)))
    emission_scores = np.array([crf.emissions[ids].sum(axis=0) for ids in feature_ids])[
        range(5), paths
    ].sum(axis=1)
    path_probs = np.exp(
        emission_scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    path_probs = path_probs / path_probs.sum()
    one_hot = np.eye(3)[paths]
    true_path_index = 100
    transition_counts = np.einsum("pta,ptb->pab", one_hot[:, :-1], one_hot[:, 1:])
    marginals = np.tensordot(path_probs, one_hot, 1)
    emission_gradient = np.zeros_like(crf.emissions)
    for ids, residual in zip(feature_ids, one_hot[true_path_index] - marginals):
        np.add.at(emission_gradient, ids, residual)

    repeated_batch = SequenceBatch(
        features, np.tile(token_ids, 2), np.arange(10) % 5 == 0
    )
    gradient = crf.gradient(repeated_batch, np.tile(paths[true_path_index], 2))

    assert crf.marginals(repeated_batch) == approx(np.tile(marginals, (2, 1)), abs=1e-5)
    assert gradient.transitions == approx(
        2
        * (
            transition_counts[true_path_index]
            - np.tensordot(path_probs, transition_counts, 1)
        ),
        abs=1e-4,
    )
    assert np.allclose(gradient.emissions, 2 * emission_gradient, atol=1e-4)


def test_blocked_forward_pass_matches_sequential_for_slow_mixing_chain():
    potentials = np.random.default_rng(2).uniform(0.95, 1, (700, 2))
    transitions = np.array([[1, 1e-4], [2e-4, 1]])
    expected = [np.full(2, 0.5)]
    for potential in potentials[:-1]:
        next_message = (expected[-1] * potential) @ transitions
        expected.append(next_message / next_message.sum())
    assert compute_forward_messages(
        potentials, transitions, np.arange(700) == 0
    ) == approx(np.array(expected), abs=1e-6)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    languages = ["aa"] * 150 + ["bb"] * 30 + ["cc"] * 5
    rows = [
        (n, generate_text(rng, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (900, "ka lo", None),
        (901, None, "dd"),
        (902, "123", "dd"),
        (None, "ka", "dd"),
    ]
    return train_language_model(
        with_clashing_columns(table(spark, rows, SCHEMA)), max_examples=100
    )


def test_identifies_held_out_and_code_switched_texts(spark, model):
    rng = random.Random(14)
    rows = [
        (n, generate_text(rng, 12, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    spans = [
        (lang, generate_text(rng, count, SYLLABLES[lang][:4]))
        for lang, count in (("aa", 18), ("bb", 72), ("cc", 9))
    ]
    mixed_text = " ".join(text for _, text in spans)

    actual = collect_by_id(
        model.identify(
            table(spark, [*rows, (-1, mixed_text, None)], SCHEMA).drop("lang")
        )
    )

    assert model.languages == ("aa", "bb", "cc")
    assert [actual[n].lang_pred for n, *_ in rows] == [lang for *_, lang in rows]
    assert (actual[-1].lang_pred, actual[-1].score) == ("bb", approx(72 / 99, abs=0.03))
    assert [
        (lang, mixed_text.encode()[start : end + 1].decode())
        for lang, start, end in actual[-1].spans
    ] == spans


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(15), 100_000, SYLLABLES["bb"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … €́"),
        (4, f"ka lo mi {long_text}"),
        (5, "ДАНИ"),
        (5, "ДАНИ"),
        (None, "ka"),
    ]
    docs = with_clashing_columns(table(spark, rows))

    actual = sorted(
        (row.doc_id, row.lang_pred, round(row.score))
        for row in model.identify(docs).collect()
    )

    assert actual == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "bb", 1),
        (5, "cc", 1),
        (5, "cc", 1),
    ]
    assert model.identify(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("aa", ("aa", 1.0))]
)
def test_trains_with_fewer_than_two_languages(spark, lang, expected):
    docs = table(spark, [(1, "ka lo", lang)], SCHEMA)
    assert train_language_model(docs).identify(docs).first()[1:3] == expected
