"""Plan the candidate comparisons of a similarity join as tiles of bounded size.

A family is a connected component of candidates that share signatures. Each family is split into blocks, and a tile is
either one block or two blocks that share a signature. A large family, such as a million near-duplicates of one page,
would require comparing all pairs of blocks. To avoid this, its members are first assigned to zones in linear time:

* ``settled`` members are linked to the family's pivot (its most typical member), so they need no pairwise comparison.
* ``remote`` members have so many unique shingles that only a smaller set can meet the similarity threshold. They never
  match each other, and most cannot match any member.
* ``open`` covers the remaining members, including all members of small families.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.scratch import materialise
from skyledger.operators.ordering import running_totals
from skyledger.operators.summaries import summarise

TILE_KEYS = ("family", "first_block", "second_block")

# Short documents get a minimum weight, which caps the number of documents per block.
_WEIGHT = "greatest(n_shingles, 256)"
_SMALL_FAMILY_BLOCKS = 2


class ComparisonPlan(NamedTuple):
    """Tile assignments for the remaining comparisons, and the links already found during planning."""

    # Tile assignments: doc_id, block and the TILE_KEYS columns. Each document pair is compared in at most one tile.
    seats: DataFrame
    links: DataFrame


def schedule(
    candidates: DataFrame,
    with_shingles: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    block_shingles: int,
    find_all_links: bool,
) -> ComparisonPlan:
    """Plan the tiles needed to find the candidates' connected components, or every link if ``find_all_links`` is set.

    ``candidates`` must have ``doc_id``, ``n_shingles``, ``signatures`` and ``text`` columns. ``with_shingles`` converts
    the text to shingle sets.
    """
    edges = _join_signature_leaders(candidates)
    families = connected_components(edges.select("doc_id", "leader")).toDF(
        "doc_id", "family"
    )
    members = materialise(
        summarise(edges, ["doc_id", "n_shingles"], leader="min(leader)").join(
            families, "doc_id"
        )
    )
    weights = summarise(members, ["family"], weight=f"sum({_WEIGHT})")
    large_families = materialise(
        weights.filter(F.col("weight") > _SMALL_FAMILY_BLOCKS * block_shingles).select(
            "family"
        )
    )

    zone_defaults = {
        "zone": F.lit("open"),
        "reach": F.lit(2**62),
        "pivot": F.col("doc_id"),
    }
    zoned = members.join(large_families, "family", "left_anti").withColumns(
        zone_defaults
    )
    if not large_families.isEmpty():
        sets = with_shingles(
            members.join(large_families, "family").join(
                candidates.select("doc_id", "text"), "doc_id"
            )
        )
        zoned = zoned.unionByName(_assign_pivot_zones(materialise(sets), threshold))
    tile_assignments = _assign_tiles(
        edges, _blocks(zoned, block_shingles), find_all_links
    )
    return ComparisonPlan(
        tile_assignments, zoned.filter("zone = 'settled'").select("doc_id", "pivot")
    )


def _join_signature_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each candidate with the ``leader`` (smallest ``doc_id``) of every signature it shares with another."""
    exploded = candidates.selectExpr(
        "doc_id", "n_shingles", "explode(signatures) AS signature"
    )
    leaders = materialise(
        summarise(
            exploded, ["signature"], leader="min(doc_id)", holders="count(*)"
        ).filter("holders > 1")
    )
    return materialise(
        exploded.join(leaders, "signature")
        .select("doc_id", "n_shingles", "leader")
        .distinct()
    )


def _assign_pivot_zones(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members that may have a match, with ``pivot``, ``zone`` and ``reach`` (maximum matching set size)."""
    numerator, denominator = threshold.as_integer_ratio()

    def max_match_size_sql(overlap_sql: str) -> str:
        return f"bigint({overlap_sql}) * {numerator + denominator} DIV {numerator} - n_shingles"

    exploded = sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    frequencies = materialise(exploded.groupBy("shingle").count().filter("count > 1"))
    overlaps = summarise(
        exploded.join(frequencies, "shingle"),
        ["doc_id"],
        shareable="count(*)",
        support="sum(count)",
    )
    members = materialise(sets.drop("shingles").join(overlaps, "doc_id"))
    pivot_ids = summarise(
        members,
        ["family"],
        pivot="max_by(doc_id, struct(support / n_shingles, doc_id))",
    )
    pivots = materialise(
        pivot_ids.join(
            sets.selectExpr("doc_id AS pivot", "shingles AS pivot_shingles"), "pivot"
        )
    )
    zone_sql = f"""CASE WHEN {max_match_size_sql("size(array_intersect(shingles, pivot_shingles))")} >= size(pivot_shingles)
               THEN 'settled' WHEN reach < n_shingles THEN 'remote' ELSE 'open' END AS zone"""
    zoned = materialise(
        members.join(sets.select("doc_id", "shingles"), "doc_id")
        .join(pivots, "family")
        .withColumn("reach", F.expr(max_match_size_sql("shareable")))
        .selectExpr(
            "family", "doc_id", "n_shingles", "leader", "pivot", "reach", zone_sql
        )
    )
    min_sizes = materialise(
        summarise(
            zoned.filter("zone != 'remote'"), ["family"], smallest="min(n_shingles)"
        )
    )
    return zoned.join(min_sizes, "family").filter("reach >= smallest").drop("smallest")


def _blocks(zoned: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each member to a block, sorting within each zone to group members that can skip the same tiles."""
    sort_key = F.expr(
        "CASE zone WHEN 'settled' THEN n_shingles WHEN 'remote' THEN reach ELSE leader END"
    )
    weighted = zoned.withColumn("weight", F.expr(_WEIGHT))
    cumulative = running_totals(
        weighted, ["family", "zone", sort_key, "doc_id"], {"filled": "weight"}
    ).table
    block_sql = f"struct(zone, filled DIV {int(block_shingles)} AS number) AS block"
    return materialise(
        cumulative.selectExpr("doc_id", "family", block_sql, "n_shingles", "reach")
    )


def _assign_tiles(
    edges: DataFrame, blocks: DataFrame, find_all_links: bool
) -> DataFrame:
    block_edges = edges.drop("n_shingles").join(blocks, "doc_id")
    stats = summarise(
        block_edges,
        ["family", "leader", "block"],
        smallest="min(n_shingles)",
        reach="max(reach)",
    )
    # Zones to compare each block against. The blocks in a pair are ordered alphabetically by zone.
    zones_sql = f"""CASE block.zone WHEN 'open' THEN array('open', 'remote', 'settled') WHEN 'remote' THEN array('settled')
                ELSE IF({find_all_links}, array('settled'), NULL) END"""
    left = stats.selectExpr(
        "family",
        "leader",
        f"explode({zones_sql}) AS zone",
        "struct(block, smallest, reach) AS a",
    )
    right = stats.selectExpr(
        "leader", "block.zone", "struct(block, smallest, reach) AS b"
    )
    tiles = (
        left.join(right, ["leader", "zone"])
        .filter(
            "a.block <= b.block AND a.reach >= b.smallest AND b.reach >= a.smallest"
        )
        .select("family", "a.block", "b.block")
        .toDF(*TILE_KEYS)
        .distinct()
    )
    tile_blocks = tiles.withColumn(
        "block", F.expr("explode(array_distinct(array(first_block, second_block)))")
    )
    return tile_blocks.join(
        blocks.select("doc_id", "family", "block"), ["family", "block"]
    )
