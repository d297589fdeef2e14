"""Tests for vectorised word splitting and hashing against plain Python string operations."""

from __future__ import annotations

import unicodedata
from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.text import Words, split_by_category, split_on_whitespace

TEXTS = st.lists(
    st.text(st.sampled_from("ab \n\x00é.") | st.characters(codec="utf-8"), max_size=40),
    max_size=6,
)


def decode_word_lists(words: Words) -> list[list[str]]:
    vocabulary, codes = words.vocabulary()
    return [
        vocabulary.take(codes[start:end]).to_pylist()
        for start, end in pairwise(words.bounds)
    ]


@given(TEXTS)
def test_splits_on_whitespace_and_hashes_words_uniquely(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    assert decode_word_lists(words) == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]
    pairs = set(zip(sum(decode_word_lists(words), []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS)
def test_splits_by_unicode_category(texts):
    def extract_alphanumeric_runs(text: str) -> list[str]:
        grouped = groupby(text, lambda char: unicodedata.category(char)[0] in "LN")
        return ["".join(run) for is_alphanumeric, run in grouped if is_alphanumeric]

    assert decode_word_lists(
        split_by_category(pa.array(texts, pa.string()), "LN")
    ) == list(map(extract_alphanumeric_runs, texts))
