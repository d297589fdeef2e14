"""Tests for the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest

from skyledger.operators import evaluation
from skyledger.operators.format_rules import count_by_label
from skyledger.operators.ordering import get_latest_per_key
from skyledger.operators.small_tables import create_inline_table
from skyledger.plans import (
    delay_prediction,
    delay_screening,
    labelling,
    network,
    overview,
    quality,
    report_tables,
)
from skyledger.plans.ingest import EXPORT_LAYOUT
from skyledger.sources.tables import TABLE_SCHEMAS, read_flights, read_table
from skyledger.streaming.redeliveries import deduplicate_stream
from tests.support.compare import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(session_setting):
    session_setting("spark.sql.maxMetadataStringLength", "10000")


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir):
    plan = get_physical_plan(report_tables.revenue_by_route_type(spark, sample_dir))
    assert (
        "ReadSchema: struct<route_type:string,passengers:int,revenue_usd:double>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(passengers,0\)", plan)
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "job",
    [
        labelling.label_flights,
        labelling.reference_coding,
        quality.outlier_flights,
        delay_prediction.stratified_split,
    ],
)
def test_per_flight_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job", [delay_screening.score_roc_curve, network.unmapped_cities]
)
def test_global_ordering_avoids_single_partition(spark, sample_dir, job):
    assert "SinglePartition" not in get_physical_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        overview.top_routes_by_revenue,
        network.top_routes_by_flights,
        quality.first_rows_preview,
    ],
)
def test_top_n_queries_avoid_global_sort(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_latest_per_key_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        get_latest_per_key(read_flights(spark, sample_dir), "flight_id", ["row_no"])
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_redeliveries_are_partially_deduplicated_before_shuffle(spark):
    deduped_df = deduplicate_stream(
        spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS message_id")
    )
    assert (
        re.search(r"Exchange.*MapInArrow", get_physical_plan(deduped_df), re.DOTALL)
        and deduped_df.count() == 2001
    )


def test_each_csv_line_is_split_once(spark, sample_dir):
    plan = get_physical_plan(
        EXPORT_LAYOUT.records(read_table(spark, sample_dir, "flight_csv"))
    )
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


def test_csv_validation_filters_lines_before_splitting(spark, sample_dir):
    plan = get_physical_plan(
        EXPORT_LAYOUT.faults(read_table(spark, sample_dir, "flight_csv"))
    )
    assert re.search(r"Generate.*Filter[^\n]*octet_length", plan, re.DOTALL)


def test_classifier_sorts_scores_once(spark, sample_dir):
    with patch.object(
        evaluation, "running_totals", wraps=evaluation.running_totals
    ) as running_totals_spy:
        delay_prediction.delay_classifier(spark, sample_dir)
    assert running_totals_spy.call_count == 1


def test_many_overlapping_ranges_are_matched_without_range_join(spark):
    rng = random.Random(2)
    bounds = [
        (low, low + rng.choice([-1, 0, 1, 3, 40]))
        for low in rng.choices(range(2000), k=700)
    ]
    rules = [
        (n, "x", None, low, high, False, f"label {n}")
        for n, (low, high) in enumerate([*bounds, (2090, None)])
    ]
    intervals = {
        label: range(low, 2100 if high is None else high)
        for *_, low, high, _, label in rules
    }
    labels = [
        next((label for label, interval in intervals.items() if x in interval), None)
        for x in range(2100)
    ]

    counts_df = count_by_label(
        spark.range(2100).toDF("x"),
        create_inline_table(spark, rules, TABLE_SCHEMAS["format_rules"]),
    )

    assert {row.label_text: row.num_rows for row in counts_df.collect()} == Counter(
        labels
    )
    assert not re.search(r"Join[^\n]*amount", get_physical_plan(counts_df))
