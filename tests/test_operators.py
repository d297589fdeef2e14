"""Tests for the generic operators, including code paths that only very large tables would trigger."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from skyledger.operators import (
    blocks,
    encoding,
    format_rules,
    lookups,
    order_statistics,
    small_tables,
)
from skyledger.operators.columns import numeric_columns
from skyledger.operators.evaluation import count_pairs
from skyledger.operators.order_statistics import OrderStatistics
from skyledger.operators.ordering import running_totals, sum_squared_differences
from skyledger.operators.quantiles import exact_quartiles
from skyledger.operators.repairs import fit_cleaning_rules
from skyledger.operators.summaries import summarise
from skyledger.plans import fleet, ingest, labelling, prepared, routes
from skyledger.streaming import corrections
from tests.support.compare import (
    assert_matches_sql,
    get_physical_plan,
    get_reference_sql,
)


def make_edge_case_columns() -> pd.DataFrame:
    rng, size = np.random.default_rng(11), 2001
    return pd.DataFrame(
        {
            "plain": rng.normal(size=size),
            "mostly one value": np.where(
                rng.random(size) < 0.7, 5.0, rng.normal(5, 1e-9, size)
            ),
            "neighbouring doubles": 1 + rng.integers(50, size=size) * 2.0**-52,
            "huge offset": 1e15 + rng.integers(1000, size=size),
            "all magnitudes": rng.choice([-1, 1], size)
            * 10.0 ** rng.uniform(-320, 300, size),
            "subnormal": rng.integers(-40, 40, size=size) * 5e-324,
            "nested clumps": 1
            + 10.0 ** -rng.integers(3, 15, size=size) * rng.random(size),
            "Load_Factor_% `odd.name`": rng.integers(3, size=size).astype(float),
        }
    )


@pytest.mark.parametrize("fine_buckets", [order_statistics.FINE_BUCKETS, 16])
def test_values_at_ranks_are_exact(spark, monkeypatch, fine_buckets):
    monkeypatch.setattr(order_statistics, "FINE_BUCKETS", fine_buckets)
    pdf = make_edge_case_columns()
    ranks = [0, 1, 499, 1000, 1001, 1777, 2000]

    actual = OrderStatistics.scan(spark.createDataFrame(pdf), list(pdf)).values_at(
        dict.fromkeys(pdf, ranks)
    )

    assert actual == {
        name: dict(zip(ranks, np.sort(values)[ranks])) for name, values in pdf.items()
    }


def test_values_at_ranks_preserve_bigint_precision(spark):
    df = spark.range(1000).selectExpr(
        f"{2**63 - 1}L - id AS high", f"{-(2**63) + 1}L + id AS low"
    )
    actual = OrderStatistics.scan(df, ["high", "low"]).values_at(
        {"high": [500], "low": [3]}
    )
    assert actual == {"high": {500: 2**63 - 500}, "low": {3: -(2**63) + 4}}


def test_quartiles_interpolate_and_ignore_null_and_non_finite_values(spark):
    values = [1.0, 2.0, None, math.nan, 10.0, math.inf, 100.0]
    [quartiles] = exact_quartiles(
        spark.createDataFrame([(x,) for x in values], "x double"), ["x"]
    ).values()
    assert (quartiles.q1, quartiles.median, quartiles.q3) == (1.75, 6.0, 32.5)


def test_iqr_fences_are_computed_after_imputation(spark):
    complete_pdf = pd.DataFrame(
        np.random.default_rng(2).normal(size=(14, 14))
    ).add_prefix("x")
    pdf = complete_pdf.where(np.tri(14, dtype=bool))

    rules = fit_cleaning_rules(spark.createDataFrame(pdf), list(pdf), clipped=list(pdf))

    for name, values in pdf.items():
        q1, q3 = values.fillna(values.median()).quantile([0.25, 0.75])
        expected = (values.median(), q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert (
            rules[name].fill_value,
            rules[name].lower_fence,
            rules[name].upper_fence,
        ) == approx(expected)


def test_running_totals_continue_across_partitions(spark, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session_setting("spark.sql.shuffle.partitions", "13")

    df, totals = running_totals(
        spark.range(1000).selectExpr("id", "id % 7 AS n"),
        [F.desc("id")],
        {"so_far": "n"},
    )

    expected = np.cumsum(np.arange(1000)[::-1] % 7)
    assert df.orderBy(F.desc("id")).toPandas().so_far.tolist() == expected.tolist()
    assert totals == {"so_far": expected[-1]}


def test_sum_squared_differences_handles_position_gaps(spark):
    positions = [
        -(2**63),
        -(2**44) - 1,
        -(2**44),
        -1,
        0,
        2**22 - 1,
        2**22,
        2**22 + 5,
        2**60,
        2**63 - 1,
    ]
    values = np.random.default_rng(4).normal(size=len(positions))
    df = spark.createDataFrame(
        list(zip(positions, values.tolist()))[::-1], "position bigint, x double"
    )
    assert sum_squared_differences(df, "position", "x") == approx(
        np.sum(np.diff(values) ** 2)
    )


def test_pair_counts_can_exceed_bigint_range(spark):
    n = 10**12
    df = spark.createDataFrame(
        [(1.0, 0, n), (2.0, n, 2 * n)], "score double, events bigint, trials bigint"
    )
    pairs = count_pairs(df, ["score"], "events", "trials")["score"]
    assert (pairs.concordant, pairs.tied, pairs.discordant, pairs.auc) == (
        n**2,
        n**2,
        0,
        0.75,
    )


def test_large_block_sums_are_merged_on_executors(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_COLLECTED_BYTES", 1)
    df = spark.range(50_000, numPartitions=40).selectExpr("id", "NULL AS gap")
    with blocks.row_blocks(df, ["id", "gap"]) as cached_blocks:
        totals = cached_blocks.total(
            lambda block: np.array([[block[:, 0].sum()], [np.isnan(block).sum()]])
        )
    assert totals.tolist() == [[50_000 * 49_999 / 2], [50_000]]


@pytest.mark.parametrize(
    "job",
    [
        fleet.fleet_average_merge,
        routes.route_scorecard,
        prepared.category_codes,
        prepared.prepare_new_flights,
        labelling.reference_coding,
        labelling.apply_format_rules,
        corrections.upsert_flights,
        ingest.guess_csv_schema,
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, session_setting, job
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(lookups, "MAX_SALTED_KEYS", 2)
    monkeypatch.setattr(encoding, "MAX_INLINE_CODES", 2)
    monkeypatch.setattr(format_rules, "MAX_INLINE_RULES", 2)
    assert_matches_sql(job(spark, awkward_dir), get_reference_sql(job), awkward_dir)


def test_salting_distributes_hot_key_across_partitions(
    spark, monkeypatch, session_setting
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.adaptive.enabled", "false")
    session_setting("spark.sql.shuffle.partitions", "16")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 50)
    df = spark.range(12_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = summarise(df, ["key"], num_rows="count(*)", last_id="max(id)")

    joined_df = lookups.attach_lookup(df, lookup_df, "key", "num_rows", "id").where(
        "last_id >= id"
    )

    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 2 * 12_000 / 16


def test_only_small_tables_are_collected(spark, monkeypatch):
    monkeypatch.setattr(small_tables, "MAX_FETCHED_TEXT_BYTES", 100)
    assert small_tables.collect_if_small(spark.range(3), max_rows=3) == [
        (0,),
        (1,),
        (2,),
    ]
    assert small_tables.collect_if_small(spark.range(4), max_rows=3) is None
    assert (
        small_tables.collect_if_small(
            spark.range(1).selectExpr("repeat('x', 101) AS note"), max_rows=3
        )
        is None
    )
    assert small_tables.collect_if_small(
        spark.range(1).selectExpr("repeat('x', 99)"), max_rows=3
    ) == [("x" * 99,)]


def test_summarise_supports_custom_aggregates_and_keep_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4), (None, 9)], "key string, x int")
    assert summarise(df, ["key"], spread=F.max("x") - F.min("x")).collect() == [
        ("a", 3)
    ]
    assert summarise(df, ["key"], keep_null_keys=True, total="sum(x)").count() == 2


def test_numeric_columns_filters_by_type_and_name(spark):
    df = spark.range(1).selectExpr(
        "id", "1.5 AS x", "'a' AS kind", "0 AS kind_enc", "0D AS x_scaled"
    )
    assert numeric_columns(df, without=["id"], skip_suffixes=["_enc", "_scaled"]) == [
        "x"
    ]
