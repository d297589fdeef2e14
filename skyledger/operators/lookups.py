"""Join a large table to a lookup table whose size is only known once it has been computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 32


def attach_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, weight: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per join key and should be materialised or checkpointed.

    The lookup table is broadcast if its estimated size is small enough. Otherwise a shuffle join is used
    and skewed keys are salted: the lookup's ``weight`` column holds the row count per key, and ``spread_by``
    names a column of ``df`` that varies within a key and is hashed to pick the salt. ``weight`` is not
    added to the result.
    """
    if is_broadcastable(lookup_df):
        joined_df = df.join(F.broadcast(lookup_df.drop(weight)), key, "left")
    else:
        joined_df = _salted_join(df, lookup_df, key, weight, spread_by)
    return joined_df.select(*df.columns, *lookup_df.drop(key, weight).columns)


def is_broadcastable(side: DataFrame) -> bool:
    """Return whether a materialised or checkpointed join side is small enough to broadcast."""
    row_bytes = f"octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}"
    return (
        side.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, weight: str, spread_by: str
) -> DataFrame:
    # Salt only the most frequent keys: any key past the limit holds under 1 / MAX_SALTED_KEYS of the rows.
    skewed_keys_df = (
        lookup_df.filter(F.col(weight) > ROWS_PER_SALT)
        .groupBy(F.xxhash64(key).alias("_key_hash"))
        .agg(F.ceil(F.max(weight) / ROWS_PER_SALT).alias("_salts"))
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        hashed_df = side.withColumn("_key_hash", F.xxhash64(key))
        return (
            hashed_df.join(F.broadcast(skewed_keys_df), "_key_hash", "left")
            .drop("_key_hash")
            .fillna({"_salts": 1})
        )

    row_salt = F.pmod(F.xxhash64(spread_by), F.col("_salts"))
    exploded_salts = F.expr("explode(sequence(0L, _salts - 1))")
    salted_df = with_salt_count(df).withColumn("_salt", row_salt).drop("_salts")
    salted_lookup_df = (
        with_salt_count(lookup_df)
        .withColumn("_salt", exploded_salts)
        .drop("_salts", weight)
    )
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left")
