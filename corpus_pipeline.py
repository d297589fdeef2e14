"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input directory for its auxiliary tables. Every stage
but the last preserves the columns of its input. Empty input produces empty output, and rows with a null ``doc_id`` are
dropped. Rows with the same id are kept or dropped together, except in line deduplication, which evaluates each row's
text separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.literals import quoted
from skyledger.llm.decontamination import find_leaks
from skyledger.llm.jaccard_join import jaccard_classes
from skyledger.llm.line_dedup import dedup_lines
from skyledger.llm.packing import pack, build_packing_items
from skyledger.llm.queries import resample_by_quality, read_corpus_table
from skyledger.llm.scratch import release_shuffles, materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling towards those labelled as good. Texts with no words are dropped."""
    selected_ids = (
        resample_by_quality(spark, docs, sf_dir).filter("kept").select("doc_id")
    )
    return _filter_by_ids(docs, selected_ids.hint("shuffle_hash"), "left_semi")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one edit of an earlier line, update ``n_chars``, and drop documents with no lines left.

    Documents whose text was already null or blank are kept.
    """
    other_columns = [quoted(name) for name in docs.columns if name != "text"]
    deduped = dedup_lines(
        docs.select("doc_id", "text", F.struct(*other_columns).alias("others"))
    )
    retained = deduped.filter("n_lines = 0 OR size(removed_lines) < n_lines")
    overrides = {
        "text": "text",
        "n_chars": "IF(size(removed_lines) = 0, others.n_chars, length(text)) AS n_chars",
    }
    return retained.selectExpr(
        *(overrides.get(name, f"others.{quoted(name)}") for name in docs.columns)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are not treated as duplicates."""
    return _exclude_ids(
        docs, jaccard_classes(docs, count_links=False).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing half of a benchmark item or one of its word 13-grams. Null and empty texts are kept."""
    return _exclude_ids(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Texts with no words are skipped."""
    return pack(build_packing_items(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return docs


def _exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. The ids are materialised so Spark knows their size and can broadcast them if small."""
    return _filter_by_ids(docs, materialise(excluded.select("doc_id")), "left_anti")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return (
        docs.filter("doc_id IS NOT NULL")
        .join(ids, "doc_id", how)
        .select(*map(quoted, docs.columns))
    )
