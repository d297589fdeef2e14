"""Detect benchmark contamination with greedy string tiling, including fragmented and reordered matches.

Benchmark seeds (all n-grams of ``min_match`` words) are matched against the corpus in a map-side join, so the corpus
is never shuffled. Every tile is made of seeds, so tiling only runs on document-item pairs whose shared seeds already
cover enough of the item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.corpus import select_texts, select_utf8_texts, text_or_empty
from skyledger.llm.scratch import materialise
from skyledger.llm.shards import find_keys
from skyledger.llm.text import (
    RollingHash,
    split_by_category,
    iter_chunks,
    owners,
    concat_ranges,
    run_bounds,
)
from skyledger.llm.tiling import find_greedy_tiles
from skyledger.operators.ordering import running_totals
from skyledger.settings import require_between, require_positive

BLOCK_BYTES = 8 * 2**20

_FILTER_BITS = 22


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
    long_match: int = 13,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` where tiles cover at least ``min_coverage`` of an item's words.

    A single tile of at least ``long_match`` words is unlikely to be a coincidence, so it counts regardless of coverage.

    Words are lowercased runs of letters and digits. A tile spans at least ``min_match`` words, so null, empty or
    shorter items and documents never match. Tile positions are zero-based word offsets. Each row of ``docs`` is
    searched independently. Rows of ``benchmark`` are deduplicated, and a null ``item_id`` is kept.

    The benchmark is broadcast in blocks of ``block_bytes`` plus at most one item. Each block costs one corpus scan.

    Texts are never truncated, and other columns are ignored regardless of their names. The result is empty if either
    input is empty.
    """
    require_between("the coverage", min_coverage, 0, 1)
    require_positive("the shortest match", min_match)
    require_positive("the size of a block", block_bytes)
    items = (
        benchmark.select("item_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        .where("text != ''")
        .distinct()
    )
    cumulative = running_totals(
        items.withColumn("size", F.octet_length("text")),
        ["item_id", "text"],
        {"end": "size"},
    )
    blocks = [
        cumulative.table.where(
            F.col("end").between(offset + 1, offset + block_bytes)
        ).select("item_id", "text")
        for offset in range(0, max(1, cumulative.grand_totals["end"]), block_bytes)
    ]
    indexes = (
        _SeedIndex(block.toArrow(), min_coverage, min_match, long_match)
        for block in blocks
    )
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    return reduce(
        DataFrame.union,
        (
            _search_seed_index(select_utf8_texts(docs), index, item_id_type)
            for index in indexes
        ),
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, coverage, item_ids`` for each distinct document id.

    ``coverage`` is the maximum over the matched items. Clean documents get 0 and an empty ``item_ids`` array.
    """
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.max("coverage").alias("coverage"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    doc_ids = select_texts(docs).select("doc_id").distinct()
    return doc_ids.join(leaks_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "coverage IS NOT NULL AS contaminated",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(item_ids, array()) AS item_ids",
    )


class _SeedBatch:
    """Word hashes for a batch of texts, plus each seed's start offset, text index and hash."""

    def __init__(self, texts: pa.Array, min_match: int) -> None:
        words = split_by_category(pc.utf8_lower(texts), "LMN")
        seed_counts = np.maximum(np.diff(words.bounds) - min_match + 1, 0)
        self.words = words.hashes()
        self.bounds = words.bounds
        self.starts = concat_ranges(words.bounds[:-1], seed_counts)
        self.owners = owners(seed_counts)
        self.seeds = RollingHash(self.words).of(self.starts, min_match)

    def words_of(self, text_idx: int) -> np.ndarray:
        return self.words[self.bounds[text_idx] : self.bounds[text_idx + 1]]


class _SeedIndex:
    """Inverted index from each distinct seed to its positions in a block of benchmark items."""

    def __init__(
        self, block: pa.Table, min_coverage: float, min_match: int, long_match: int
    ) -> None:
        self.min_coverage = min_coverage
        self.min_match = min_match
        self.long_match = long_match
        self.item_ids = block["item_id"].to_pylist()
        self.items = _SeedBatch(block["text"].combine_chunks(), min_match)
        order = np.argsort(self.items.seeds)
        self.postings, self.posting_bounds = self.items.starts[order], run_bounds(
            self.items.seeds[order]
        )
        self.seeds = self.items.seeds[order[self.posting_bounds[:-1]]]
        # Prefilter on the hash prefix so that most corpus n-grams skip the seed lookup.
        self.may_be_seed = np.zeros(2**_FILTER_BITS, bool)
        self.may_be_seed[self.seeds >> (64 - _FILTER_BITS)] = True

    def leaks(self, chunk: pa.RecordBatch) -> Iterator[dict]:
        texts = _SeedBatch(chunk["text"], self.min_match)
        prefilter_hits = np.flatnonzero(
            self.may_be_seed[texts.seeds >> (64 - _FILTER_BITS)]
        )
        found, seed_indices = find_keys(self.seeds, texts.seeds[prefilter_hits])
        row_indices = texts.owners[prefilter_hits[found]]
        for start, end in pairwise(run_bounds(row_indices)):
            for item_idx in self._well_seeded(np.unique(seed_indices[start:end])):
                item_words = self.items.words_of(item_idx)
                tiles = find_greedy_tiles(
                    item_words, texts.words_of(row_indices[start]), self.min_match
                )
                coverage = sum(tile.length for tile in tiles) / len(item_words)
                if coverage >= self.min_coverage or any(
                    tile.length >= self.long_match for tile in tiles
                ):
                    doc_id = chunk["doc_id"][row_indices[start]].as_py()
                    item_id = self.item_ids[item_idx]
                    yield {
                        "doc_id": doc_id,
                        "item_id": item_id,
                        "coverage": coverage,
                        "tiles": sorted(tiles),
                    }

    def _well_seeded(self, seed_indices: np.ndarray) -> np.ndarray:
        offsets = self.posting_bounds[seed_indices]
        starts = np.sort(
            self.postings[
                concat_ranges(offsets, self.posting_bounds[seed_indices + 1] - offsets)
            ]
        )
        newly_covered = np.minimum(
            np.diff(starts, prepend=-self.min_match), self.min_match
        )
        items, offsets = np.unique(
            np.searchsorted(self.items.bounds, starts, side="right") - 1,
            return_index=True,
        )
        sizes = self.items.bounds[items + 1] - self.items.bounds[items]
        covered = np.add.reduceat(newly_covered, offsets)
        return items[
            (covered / sizes >= self.min_coverage) | (covered >= self.long_match)
        ]


def _search_seed_index(
    texts: DataFrame, index: _SeedIndex, item_id_type: str
) -> DataFrame:
    schema = StructType.fromDDL(
        f"doc_id long, item_id {item_id_type}, coverage double, "
        "tiles array<struct<item_start: int, text_start: int, length: int>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            if leaks := list(index.leaks(chunk)):
                yield pa.RecordBatch.from_pylist(leaks, arrow_schema)

    return materialise(texts.mapInArrow(search_batches, schema))
