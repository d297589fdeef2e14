"""Exact self-join of documents on the Jaccard similarity of their word shingles, using PartEnum signatures.

1. Reduce documents with identical shingle sets to one representative.
2. Count signatures across all representatives. Most documents need no shared signature and are pruned.
3. Assign the remaining candidates to tiles of bounded size, based on their shared signatures.
4. Within each tile, compute the exact similarity of sets that share a signature. Each task returns a spanning forest
   and link counts, never the individual pairs.
5. Merge the forests into connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.corpus import deduplicate_by_id
from skyledger.llm.families import TILE_KEYS, schedule
from skyledger.llm.partenum import PartEnum
from skyledger.llm.scratch import release_shuffles, materialise
from skyledger.llm.shards import (
    SHARD_BYTES,
    Sharding,
    find_keys,
    read_key_stats,
    key_stats_schema,
)
from skyledger.llm.text import (
    RollingHash,
    iter_chunks,
    sizes_to_offsets,
    owners,
    concat_ranges,
    split_on_whitespace,
)
from skyledger.operators.summaries import summarise
from skyledger.settings import require_between, require_positive

BLOCK_SHINGLES = 2**18

_TALLY_FIELDS = ("key", "holders")


def jaccard_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    count_links: bool = True,
    shard_bytes: int = SHARD_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, n_links`` for every document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of 64-bit shingle hashes; a text
    shorter than one shingle is hashed whole. Two documents are linked if their similarity is at least ``threshold``.
    Null, empty and blank texts are never linked. ``component_id`` is the smallest id in the connected component, and
    ``n_links`` counts the other directly linked documents, including exact duplicates. Counting takes time proportional
    to the number of links between distinct sets. With ``count_links=False`` that column is omitted, and even a huge
    cluster of near-duplicates takes roughly linear time.

    Rows are deduplicated by id, keeping the text with the highest hash. ``shard_bytes`` and ``block_shingles`` bound
    per-task memory and do not affect the result.

    Texts are never truncated, and other columns are ignored regardless of their names. Empty input returns no
    rows.
    """
    require_between("the threshold", threshold, 0.01, 1)
    require_positive("the number of words in a shingle", shingle_words)
    spark = docs.sparkSession
    config = _ShingleConfig(shingle_words, PartEnum(Fraction(str(threshold))))
    texts = deduplicate_by_id(docs)
    members = _with_representatives(texts, config)
    sharding = Sharding.of(
        spark, members.agg(F.sum("n_bytes")).first()[0] or 0, shard_bytes
    )
    candidates = _find_candidates(
        texts, members.filter("doc_id = representative"), config, sharding
    )
    release_shuffles(spark)

    assignments, pivot_links = schedule(
        candidates,
        config.with_sets,
        config.scheme.threshold,
        block_shingles,
        count_links,
    )
    forests = materialise(
        assignments.join(candidates, "doc_id")
        .withColumn(
            "side", F.expr("int(block = second_block) - int(block = first_block)")
        )
        .repartition(sharding.tasks, *TILE_KEYS)
        .groupBy(*TILE_KEYS)
        .applyInArrow(
            lambda tile: _link_tile_documents(tile, config),
            "representative long, root long, links long",
        )
    )
    components = connected_components(forests.drop("links").union(pivot_links)).toDF(
        "representative", "component"
    )
    clusters = members.join(components, "representative", "left")
    columns = [
        "doc_id",
        "n_shingles",
        "coalesce(component, representative) AS component_id",
    ]
    if count_links:
        link_counts = materialise(
            summarise(forests, ["representative"], links="sum(links)")
        )
        clusters = materialise(clusters).join(link_counts, "representative", "left")
        columns.append("coalesce(links, 0) + copies - 1 AS n_links")
    return clusters.selectExpr(*columns)


@dataclass(frozen=True)
class _ShingleConfig:
    words: int
    scheme: PartEnum

    def sets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each row's text."""
        for chunk in iter_chunks(batches):
            words = split_on_whitespace(pc.ascii_lower(chunk["text"]))
            word_counts = np.diff(words.bounds)
            lengths = np.minimum(word_counts, self.words)
            counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
            shingles = RollingHash(words.hashes()).of(
                concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
            )
            for start, end in pairwise(sizes_to_offsets(counts).tolist()):
                sorted_hashes = np.sort(shingles[start:end])
                yield np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )

    def with_sets(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``shingles`` array."""

        def shingle_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                sets = pa.array(
                    [shingles.view(np.int64) for shingles in self.sets([chunk])],
                    pa.list_(pa.int64()),
                )
                yield chunk.drop_columns("text").append_column("shingles", sets)

        return df.mapInArrow(
            shingle_batches, f"{df.drop('text').schema.toDDL()}, shingles array<long>"
        )


def _with_representatives(texts: DataFrame, config: _ShingleConfig) -> DataFrame:
    """Annotate each document with the smallest id and count of the documents with the same non-empty shingle set."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = list(config.sets([chunk]))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                }
            )

    profiles = materialise(
        texts.mapInArrow(
            profile_batches, "doc_id long, digest binary, n_shingles long, n_bytes long"
        )
    )
    duplicate_groups = materialise(
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("representative"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    defaults = {
        "representative": F.coalesce("representative", "doc_id"),
        "copies": F.expr("coalesce(copies, 1)"),
    }
    return materialise(
        profiles.join(duplicate_groups, "digest", "left")
        .withColumns(defaults)
        .drop("digest")
    )


def _find_candidates(
    texts: DataFrame,
    representatives: DataFrame,
    config: _ShingleConfig,
    sharding: Sharding,
) -> DataFrame:
    """Return the representatives that may have a match, with their text and the ``signatures`` to join on."""
    scheme = config.scheme

    def count_signatures(
        shard_key: tuple, shard: pa.Table, shard_metadata: pa.Table
    ) -> pa.Table:
        keys = [
            sharding.short_keys(scheme.signatures(shingles, band)).ravel("K")
            for shingles in config.sets(
                _select_shard_documents(shard, shard_metadata).to_batches()
            )
            for band in scheme.bands(len(shingles))
        ]
        key_counts = np.unique(
            np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True
        )
        return sharding.report(
            shard_key[0].as_py(), dict(zip(_TALLY_FIELDS, key_counts))
        )

    def select_candidates(shard: pa.Table, metadata_and_stats: pa.Table) -> pa.Table:
        shard, stats = _select_shard_documents(
            shard, metadata_and_stats
        ), read_key_stats(metadata_and_stats, _TALLY_FIELDS)

        def select_join_keys(shingles: np.ndarray, band: int) -> np.ndarray:
            signatures = scheme.signatures(shingles, band)
            found, indices = find_keys(stats["key"], sharding.short_keys(signatures))
            frequencies = np.ones(signatures.shape, np.int64)
            frequencies[found] = stats["holders"][indices]
            return scheme.meeting_points(
                signatures, frequencies, len(shingles), band
            ).view(np.int64)

        signatures = pa.array(
            [
                np.concatenate(
                    [
                        select_join_keys(shingles, band)
                        for band in scheme.bands(len(shingles))
                    ]
                )
                for shingles in config.sets(shard.to_batches())
            ],
            pa.list_(pa.int64()),
        )
        return shard.append_column("signatures", signatures).filter(
            pc.greater(signatures.value_lengths(), 0)
        )

    shards = sharding.grouped(sharding.dealt(texts))
    metadata = sharding.dealt(
        representatives.filter("n_shingles > 0").select(
            "doc_id", "copies", "n_shingles"
        )
    )
    shard_stats = shards.cogroup(sharding.grouped(metadata)).applyInArrow(
        count_signatures, key_stats_schema(_TALLY_FIELDS)
    )
    shared_key_stats = sharding.shared_keys(shard_stats)
    cogrouped = shards.cogroup(
        sharding.grouped(
            metadata.unionByName(shared_key_stats, allowMissingColumns=True)
        )
    )
    schema = (
        "doc_id long, copies long, n_shingles long, text string, signatures array<long>"
    )
    return materialise(cogrouped.applyInArrow(select_candidates, schema))


def _select_shard_documents(shard: pa.Table, metadata: pa.Table) -> pa.Table:
    """Return the documents listed in ``metadata``, with their text looked up in ``shard``."""
    metadata = metadata.filter(metadata["doc_id"].is_valid())
    index_by_id = {
        doc_id: index for index, doc_id in enumerate(shard["doc_id"].to_pylist())
    }
    texts = shard["text"].take(
        pa.array(
            [index_by_id[doc_id] for doc_id in metadata["doc_id"].to_pylist()],
            pa.int64(),
        )
    )
    return metadata.select(["doc_id", "copies", "n_shingles"]).append_column(
        "text", texts
    )


def _link_tile_documents(tile: pa.Table, config: _ShingleConfig) -> pa.Table:
    """Return each linked document's component root (smallest id) and link count within a tile.

    Only opposite sides are compared: -1 with 1 in a two-block tile, and 0 with 0 in a single-block tile.
    """
    doc_ids, copies, sides = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "side")
    )
    sets = list(config.sets(tile.to_batches()))
    sizes = np.array([len(shingles) for shingles in sets])
    doc_shingle_bits = _build_bit_matrix(
        *_index_shared_values(np.concatenate(sets), sizes), len(tile)
    )
    signatures = tile["signatures"].combine_chunks()
    doc_rows, signature_ids = _index_shared_values(
        signatures.flatten().to_numpy(), signatures.value_lengths().to_numpy()
    )
    signature_doc_bits = _build_bit_matrix(
        signature_ids, doc_rows, signature_ids.max(initial=0) + 1
    )

    roots = doc_ids.copy()
    link_counts = np.zeros(len(tile), np.int64)
    for row, (start, end) in enumerate(
        pairwise(np.searchsorted(doc_rows, np.arange(len(tile) + 1)))
    ):
        candidate_bits = np.bitwise_or.reduce(
            signature_doc_bits[signature_ids[start:end]], axis=0
        )
        candidates = np.flatnonzero(
            np.unpackbits(candidate_bits.view(np.uint8), bitorder="little")[:row]
        )
        candidates = candidates[sides[candidates] == -sides[row]]
        overlaps = np.bitwise_count(
            doc_shingle_bits[candidates] & doc_shingle_bits[row]
        ).sum(axis=1, dtype=np.int64)
        matches = candidates[
            config.scheme.are_similar(overlaps, sizes[candidates] + sizes[row])
        ]
        if len(matches):
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            roots_to_merge = np.unique(roots[np.append(matches, row)])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table(
        {"representative": doc_ids, "root": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _index_shared_values(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given flattened lists, return the list index and dense value id for each occurrence of a repeated value."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[codes]
    return owners(sizes)[is_shared], (np.cumsum(counts > 1) - 1)[codes[is_shared]]


def _build_bit_matrix(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
    matrix = np.zeros((n_rows, columns.max(initial=0) // 64 + 1), "<u8")
    np.bitwise_or.at(
        matrix, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64)
    )
    return matrix
