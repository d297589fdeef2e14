"""Test that dashboard refresh and batch report outputs match the standalone jobs, including after a failed run."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pytest import approx

from skyledger.cli import available_jobs
from skyledger.plans import dashboard, revenue_models
from skyledger.plans.batch_report import batch_report_run
from skyledger.plans.ingest import NUMBERED_TABLE
from skyledger.plans.ingest_sql import IMPORT_FLIGHTS_CSV
from skyledger.plans.overview_sql import OVERVIEW_KPIS
from skyledger.plans.prepared import CLEANED_TABLE
from skyledger.storage.store import TableStore
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_reference_sql,
)
from tests.support.invented import csv_line, make_flight, write_tables
from tests.support.outage import SimulatedOutage, failing_write


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir, tmp_path_factory) -> TableStore:
    """Return the dashboard's table store after a failed refresh and a successful retry."""
    store = TableStore(spark, tmp_path_factory.mktemp("dashboard"))
    with failing_write(CLEANED_TABLE), pytest.raises(SimulatedOutage):
        dashboard.dashboard_refresh(spark, awkward_dir, output_dir=store.root)
    dashboard.dashboard_refresh(spark, awkward_dir, output_dir=store.root)
    return store


def write_imported_as_flights(
    store: TableStore, data_dir: str, target_dir: Path
) -> str:
    """Validate the imported records and return a copy of the input directory that uses them as the flights table."""
    imported = store.read(NUMBERED_TABLE)
    assert_matches_sql(imported.drop("row_no"), IMPORT_FLIGHTS_CSV, data_dir)
    assert imported.select("row_no").distinct().count() == imported.count()
    shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns("flights.parquet")
    )
    imported.withColumn(
        "flight_date", imported.flight_date.cast("string")
    ).write.parquet(f"{target_dir}/flights.parquet")
    return str(target_dir)


def assert_contents_match_tables(
    store: TableStore, manifest_table: str, data_dir: str
) -> None:
    jobs = available_jobs()
    for entry in store.read(manifest_table).collect():
        df = store.read(entry.table_name)
        revenue_cols = (
            name
            for name in ("revenue_usd", "total_revenue", "sum_revenue")
            if name in df.columns
        )
        revenue_expr = next(revenue_cols, "NULL")
        assert entry[1:] == approx(
            tuple(df.selectExpr("count(*)", f"sum({revenue_expr})").first())
        )
        if reference_sql := get_reference_sql(jobs[entry.table_name]):
            assert_matches_sql(
                df.select(*connect_duckdb(data_dir).sql(reference_sql).columns),
                reference_sql,
                data_dir,
            )
        else:
            assert_same_rows(
                df.collect(), jobs[entry.table_name](store.spark, data_dir).collect()
            )


def test_dashboard_refresh(refreshed, awkward_dir, tmp_path):
    assert refreshed.read("dashboard_contents").count() == 18
    flights_dir = write_imported_as_flights(refreshed, awkward_dir, tmp_path / "in")
    assert_contents_match_tables(refreshed, "dashboard_contents", flights_dir)
    for table_name in ("segmented_flights", "ols_residuals", "classifier_scores"):
        assert (
            refreshed.read(table_name).count() == refreshed.read(CLEANED_TABLE).count()
        )


def test_batch_report_recovers_after_failed_write(spark, awkward_dir, tmp_path):
    store = TableStore(spark, tmp_path / "report")
    with failing_write("fleet_average_merge"), pytest.raises(SimulatedOutage):
        batch_report_run(spark, awkward_dir, output_dir=store.root)
    assert not store.has("report_contents") and not store.has("fleet_average_merge")

    assert batch_report_run(spark, awkward_dir, output_dir=store.root).count() == 14

    assert_contents_match_tables(
        store,
        "report_contents",
        write_imported_as_flights(store, awkward_dir, tmp_path / "in"),
    )
    expected_counts = {
        "imported_listing": 10,
        "route_summary_listing": 15,
        "fleet_average_listing": 12,
    }
    expected_counts["city_role_listing"] = min(
        20, store.read("city_role_departures").count()
    )
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts
    assert (
        store.read("clustered_flights").count()
        == store.read("prepare_filtered").count()
    )
    assert store.read("fast_cluster_statistics").count() == 20
    assert not store.read("delay_logit_stepwise").isEmpty()


def test_request_reuses_cleaned_table_without_overwriting_dashboard(
    spark, refreshed, awkward_dir, tmp_path
):
    settings = {
        "target": "delay_minutes",
        "predictors": ["passengers", "weather_condition_enc"],
    }
    original_paths = {
        name: refreshed.folders(name) for name in (CLEANED_TABLE, "ols_coefficients")
    }

    result_df = dashboard.analysis_on_request(
        spark, "unread", output_dir=refreshed.root, section="regression", **settings
    )

    flights_dir = write_imported_as_flights(refreshed, awkward_dir, tmp_path / "in")
    assert_same_rows(
        result_df.collect(),
        revenue_models.revenue_ols_model(spark, flights_dir, **settings).collect(),
    )
    assert {name: refreshed.folders(name) for name in original_paths} == original_paths


@pytest.mark.parametrize(
    ("section", "settings", "table", "rows"),
    [
        ("quality", {"charted": ["seat_capacity"], "bins": 7}, "measure_histograms", 7),
        ("statistics", {"routes": 3}, "top_routes_by_revenue", 3),
        ("map", {"routes": 4}, "top_routes_by_flights", 4),
        ("segments", {"max_k": 3, "k": 5}, "segment_centres", 5),
        (
            "classifier",
            {"predictors": ["month_name_enc"], "test_share": 0.4},
            "classifier_coefficients",
            1,
        ),
    ],
)
def test_request_applies_section_settings(
    spark, refreshed, awkward_dir, section, settings, table, rows
):
    dashboard.analysis_on_request(
        spark, awkward_dir, output_dir=refreshed.root, section=section, **settings
    )
    assert (
        TableStore(spark, refreshed.path("requests", section)).read(table).count()
        == rows
    )


def test_first_request_creates_cleaned_table(spark, awkward_dir, tmp_path):
    result_df = dashboard.analysis_on_request(spark, awkward_dir, output_dir=tmp_path)
    assert_matches_sql(result_df, OVERVIEW_KPIS, awkward_dir)
    assert TableStore(spark, tmp_path).has(CLEANED_TABLE)


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [({"section": "news"}, "Unknown section"), ({"k": 3}, "no setting k")],
)
def test_rejects_invalid_requests(spark, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        dashboard.analysis_on_request(spark, "unread", **settings)


@pytest.mark.parametrize("job", available_jobs().values())
def test_jobs_fail_fast_on_missing_input(spark, tmp_path, job):
    with pytest.raises(
        FileNotFoundError, match=f"is missing: nothing lies at {tmp_path}"
    ):
        job(spark, str(tmp_path))


def test_batch_report_handles_high_cardinality_categorical_column(spark, tmp_path):
    statuses = ("Delayed", "On Time")
    records = [
        make_flight(weather_condition=f"Sky {n}", on_time_status=status)
        for n in range(3000)
        for status in statuses
    ]
    lines = [
        (1, line_no, line)
        for line_no, line in enumerate(["header", *map(csv_line, records)], 1)
    ]
    data_dir = write_tables(tmp_path / "in", flight_csv=lines, city_roles=[])

    manifest_df = batch_report_run(spark, data_dir, output_dir=tmp_path / "out")

    assert not manifest_df.isEmpty()
    assert (
        TableStore(spark, tmp_path / "out").read("delay_logit_rows").first().rows_used
        == 6000
    )
