"""Tests for the corpus queries and the corpus pipeline on the shared datasets."""

from __future__ import annotations

import random
import re
import zlib

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.scratch import materialise
from tests.llm.support import generate_text, table, with_clashing_columns, words
from tests.support.compare import assert_same_rows, get_physical_plan, get_reference_sql
from tests.support.outage import simulate_executor_loss

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def labelled_dir(shared_data) -> str:
    """Return the path of the smallest dataset with enough labels to measure accuracy."""
    return str(shared_data / "sf0.01")


@pytest.mark.parametrize(
    "query", [queries.url_filter, queries.jaccard_join, queries.exact_dedup]
)
def test_query_matches_reference_sql_after_executor_loss(spark, sample_dir, query):
    result = query(spark, sample_dir)
    simulate_executor_loss(spark)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_reference_sql(query))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_toxicity_accuracy_and_recall_on_held_out_set(spark, labelled_dir):
    scores = queries.toxicity(spark, labelled_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{labelled_dir}/labels.parquet")
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95 and held_out.predicted[
        held_out.toxic == 1
    ].mean() >= 0.75


def test_language_id_accuracy_on_held_out_set(spark, labelled_dir):
    docs = pd.read_parquet(f"{labelled_dir}/documents.parquet")
    result = queries.language_id(spark, labelled_dir).toPandas().merge(docs)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() >= 0.98 and result.score.between(0, 1).all()


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a corpus of 60 clean documents plus synthetic cases for each stage, starting at ID 100."""
    rng = random.Random(16)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts, benchmark_text = {
        n: f"{generate_text(rng, 90)}\n{generate_text(rng, 90)}" for n in range(60)
    }, generate_text(rng, 27)
    texts |= {
        100: " | ".join(words(rng, 300)),
        101: None,
        102: texts[1],
        103: f"{texts[2]}\n{generate_text(rng, 9)}",
    }
    texts |= {
        104: texts[3].replace("\n", " "),
        105: f"{generate_text(rng, 45)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, None, f"s{doc_id % 7}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [rows[9], (None, "x", None, None, None)]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    spark.range(40).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(0, benchmark_text)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, planted_dir):
    docs, dropped_ids = (
        with_clashing_columns(
            queries.read_corpus_table(spark, planted_dir, "documents")
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialise(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_docs.collect()}
            - {row.doc_id for row in docs.collect()}
        )

    assert dropped_ids == [{None, 100, 101}, {102}, {104}, {105}]
    assert docs.where("n_chars != length(text)").isEmpty()
    packed = corpus_pipeline.pack_sequences(spark, docs, planted_dir)
    assert sorted(packed.select("doc_id", "n_tokens").collect()) == [
        *((n, 180) for n in range(60)),
        (103, 9),
    ]


def test_pipeline_handles_empty_tables(spark, planted_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_corpus_table(spark, planted_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
