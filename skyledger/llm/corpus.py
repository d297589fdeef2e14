"""Input preparation shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.scratch import materialise
from skyledger.operators.ordering import get_latest_per_key


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as bigint, ``text`` (empty if null) and ``extra_columns``, dropping rows with a null id."""
    columns = [
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    ]
    return docs.select(*columns).filter("doc_id IS NOT NULL")


def select_utf8_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Apply :func:`select_texts` and replace invalid UTF-8 with U+FFFD, for operators that decode characters."""
    return select_texts(docs, *extra_columns).withColumn(
        "text", F.make_valid_utf8("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and keep the row with the highest text hash for each id.

    Only rows with duplicate ids are compared, and each task emits one row per id, so a hot key cannot overload a task.
    """
    texts = select_texts(docs)
    duplicate_ids = materialise(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    duplicates = select_texts(docs, text_hash()).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    deduped = materialise(
        get_latest_per_key(duplicates, "doc_id", ["version", "text"]).drop("version")
    )
    return texts.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduped)


def text_or_empty() -> Column:
    """Return ``text`` as a string, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash the text into a ``version`` column, used to distinguish and order texts with the same id."""
    return F.hash(text_or_empty()).alias("version")


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``doc_id``. The result does not depend on partitioning.

    Rows whose hash is far above the expected cutoff are filtered out during the scan.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL")
    candidates = valid_labels.filter(
        uniform_id_hash() * valid_labels.count() < 2 * max_rows + 100
    )
    return candidates.orderBy(uniform_id_hash(), *labels.columns).limit(max_rows)


def uniform_id_hash(seed: int = 0) -> Column:
    """Hash ``doc_id`` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / 2**52
