"""Build training sequences by tokenizing documents once, applying best-fit packing and concatenating the pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.packing import pack, select_texts_with_clusters
from skyledger.llm.scratch import materialise
from skyledger.llm.text import iter_chunks
from skyledger.llm.vocabulary import Vocabulary
from skyledger.operators.ordering import get_latest_per_key


def build_training_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    per_source: int | None = 1,
    *,
    cluster: Column | None = None,
    end_token: int | None = None,
) -> DataFrame:
    """Return ``bin_id, tokens, pieces`` for each unpadded sequence of at most ``capacity`` token ids.

    ``pieces`` lists ``bin_offset, doc_id, token_start, n_tokens`` in sequence order, which gives the boundaries for
    attention masks and maps each token back to its document. ``end_token`` is appended to each document with at least
    one token and counts towards the capacity. Source and cluster constraints are the same as in :func:`packing.pack`.

    Texts are never truncated, and invalid UTF-8 becomes replacement characters. Null and empty texts are excluded.
    Rows are deduplicated by ``doc_id``, keeping the longest. Extra columns are ignored regardless of their names, and
    empty input returns no rows.
    """
    tokenized_df = materialise(
        _tokenize_documents(
            select_texts_with_clusters(docs, cluster), vocabulary, end_token
        )
    )
    piece = F.struct("bin_offset", "doc_id", "token_start", "n_tokens").alias("piece")
    assignments_df = (
        pack(tokenized_df, capacity, per_source)
        .filter("bin_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("bin_id", piece)).alias("places"))
    )
    # Slice the tokens before exploding, so a long document's full array is not copied for every piece.
    explode_expr = """inline(transform(places, p -> named_struct('bin_id', p.bin_id, 'piece', p.piece,
                 'tokens', slice(tokens, int(p.piece.token_start) + 1, int(p.piece.n_tokens)))))"""
    return (
        get_latest_per_key(
            tokenized_df, "doc_id", ["n_tokens", "source", "cluster", "tokens"]
        )
        .join(assignments_df, "doc_id")
        .selectExpr(explode_expr)
        .groupBy("bin_id")
        .agg(F.expr("sort_array(collect_list(struct(piece, tokens))) AS parts"))
        .selectExpr(
            "bin_id", "flatten(parts.tokens) AS tokens", "parts.piece AS pieces"
        )
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_token: int | None
) -> DataFrame:
    suffix = [] if end_token is None else [end_token]

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for chunk in iter_chunks(batches):
            tokens = [
                ids + suffix if ids else ids
                for ids in encode(chunk["text"].to_pylist())
            ]
            yield chunk.drop_columns("text").append_column(
                "tokens", pa.array(tokens, pa.list_(pa.int32()))
            )

    return (
        docs.withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            tokenize, "doc_id long, source string, cluster long, tokens array<int>"
        )
        .withColumn("n_tokens", F.size("tokens"))
    )
