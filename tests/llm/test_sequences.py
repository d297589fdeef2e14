"""Training sequences give back every document's tokens, under each kind of tokenizer file."""

from __future__ import annotations

import base64
import os
import random
from collections import defaultdict

import pytest

from skyledger.llm.sequences import build_training_sequences
from skyledger.llm.vocabulary import Vocabulary
from tests.llm.support import generate_text, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Synthetic vocabulary with no BPE merges: each byte is its own token.
BYTE_VOCABULARY = Vocabulary(
    ".tiktoken",
    b"\n".join(b"%s %d" % (base64.b64encode(bytes([n])), n) for n in range(256)),
)
END = 256


def unpack_sequences(sequences: list) -> dict[int, list[int]]:
    tokens_by_doc = defaultdict(list)
    pieces = [(piece, row.tokens) for row in sequences for piece in row.pieces]
    for piece, tokens in sorted(pieces, key=lambda pair: pair[0].token_start):
        tokens_by_doc[piece.doc_id] += tokens[
            piece.bin_offset : piece.bin_offset + piece.n_tokens
        ]
    return tokens_by_doc


def test_round_trip_with_edge_case_rows(spark):
    rng = random.Random(21)
    texts = {n: generate_text(rng, rng.randint(1, 30)) for n in range(200)} | {
        200: generate_text(rng, 5000),
        201: "x",
        202: "x",
    }
    rows = [(doc_id, text, f"s{doc_id % 7}") for doc_id, text in texts.items()]
    rows += [
        rows[0],
        (200, "shorter", None),
        (300, None, None),
        (301, "", "s1"),
        (None, "no id", "s1"),
    ]
    docs = with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))

    sequences = build_training_sequences(
        docs, BYTE_VOCABULARY, 256, end_token=END
    ).collect()

    assert unpack_sequences(sequences) == {
        doc_id: [*text.encode(), END] for doc_id, text in texts.items()
    }
    for row in sequences:
        doc_ids = [piece.doc_id for piece in row.pieces]
        assert sum(piece.n_tokens for piece in row.pieces) == len(row.tokens) <= 256
        assert (
            len({doc_id % 7 for doc_id in doc_ids})
            == len({texts[doc_id] for doc_id in doc_ids})
            == len(doc_ids)
        )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the tokenizer files.",
)
@pytest.mark.parametrize(
    ("name", "end"),
    [
        ("byte_bpe_50k.json", 50256),
        ("byte_bpe_50k.tiktoken", 50256),
        ("piece_bpe_32k.model", 2),
    ],
)
def test_pretrained_tokenizers_emit_end_token_only_at_document_end(spark, name, end):
    vocabulary = Vocabulary.read(spark, f"{os.environ['TOKENIZER_DIR']}/{name}")
    # The second synthetic text deliberately contains special-token literals.
    texts = [
        generate_text(random.Random(22), 900),
        "before <|endoftext|> </s> after 😀",
    ]
    docs = table(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )

    tokens_by_doc = unpack_sequences(
        build_training_sequences(docs, vocabulary, 128, end_token=end).collect()
    )

    assert tokens_by_doc == {
        doc_id: [*token_ids, end]
        for doc_id, token_ids in enumerate(vocabulary.encoder()(texts))
    }
    assert [tokens.count(end) for tokens in tokens_by_doc.values()] == [1, 1]


def test_handles_empty_table_and_rejects_unknown_tokenizer_format(spark):
    assert (
        build_training_sequences(
            table(spark, [], DOCUMENT_SCHEMA), BYTE_VOCABULARY
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="tokenizer file"):
        Vocabulary.read(spark, "words.txt")
