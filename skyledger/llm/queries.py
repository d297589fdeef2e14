"""Queries that run each corpus operator with its production settings on a full table from an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import contamination_report, find_leaks
from skyledger.llm.exact_dedup import DigestIndex
from skyledger.llm.jaccard_join import jaccard_classes
from skyledger.llm.language_id import train_language_model
from skyledger.llm.line_dedup import dedup_lines
from skyledger.llm.packing import pack, build_packing_items
from skyledger.llm.quality import compute_importance_weights, resample
from skyledger.llm.substring_dedup import remove_duplicate_substrings
from skyledger.llm.toxicity import train_toxicity
from skyledger.llm.url_filter import RULE_SCHEMA, apply_url_rules
from skyledger.operators.small_tables import create_inline_table
from skyledger.sources.tables import table_path
from skyledger.storage.workspace import new_temp_path

# The crawl's allowlist and blocklist rules: host, path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page URL. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_inline_table(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 words, with no repeated source or text within a sequence."""
    return pack(build_packing_items(read_corpus_table(spark, data_dir, "documents")))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_classes(
        read_corpus_table(spark, data_dir, "documents"), count_links=False
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains half of a benchmark item or 13 consecutive words of one, and which item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical document for its text. With ``index_dir``, earlier batches are included."""
    index = DigestIndex(spark, index_dir or new_temp_path(spark))
    return index.add(read_corpus_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share of the words, holding one of four folds out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold_id(4) == 2
    predictions_df = train_language_model(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled high quality, and whether it is sampled."""
    return resample_by_quality(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )


def resample_by_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Resample ``docs``, using those labelled high quality in ``data_dir`` as the target set."""
    return resample(
        compute_importance_weights(
            docs, read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
        )
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
