"""Tests that individual jobs write their expected auxiliary tables."""

from __future__ import annotations

import logging

from skyledger.plans import (
    fleet,
    network,
    prepared,
    prepared_sql,
    quality,
    quality_sql,
    report_tables,
    routes,
)
from skyledger.plans.dashboard import analysis_on_request
from skyledger.storage.store import TableStore
from tests.support.compare import assert_matches_sql
from tests.support.invented import (
    make_edge_case_tables,
    make_flight,
    add_row_numbers,
    write_tables,
)


def test_new_flights_are_prepared_using_only_stored_parameters(
    spark, awkward_dir, tmp_path
):
    prepared.preparation_parameters(spark, awkward_dir, output_dir=tmp_path / "learned")
    prepared.category_codes(spark, awkward_dir, output_dir=tmp_path / "learned")
    feed_only_dir = write_tables(
        tmp_path / "in", flight_feed=make_edge_case_tables()["flight_feed"]
    )

    result_df = prepared.prepare_new_flights(
        spark, feed_only_dir, learned_dir=tmp_path / "learned"
    )

    assert_matches_sql(result_df, prepared_sql.PREPARE_NEW_FLIGHTS, awkward_dir)


def test_quality_report_writes_auxiliary_tables(spark, awkward_dir, tmp_path):
    quality.data_quality_report(spark, awkward_dir, output_dir=tmp_path)
    for name in (
        "first_rows_preview",
        "describe_measures",
        "outlier_report",
        "measure_histograms",
        "zscore_boxplots",
    ):
        assert_matches_sql(
            TableStore(spark, tmp_path).read(name),
            getattr(quality_sql, name.upper()),
            awkward_dir,
        )


def test_route_map_includes_crs_and_logs_unmapped_cities(spark, tmp_path, caplog):
    flights = add_row_numbers(
        [
            make_flight(),
            make_flight(arrival_city="Yew"),
            make_flight(departure_city="Oak"),
        ]
    )
    data_dir = write_tables(
        tmp_path / "in",
        flights=flights,
        city_coords=[("Alder", 1.5, 2.0), ("Birch", -3.0, 4.0)],
    )

    with caplog.at_level(logging.INFO, "skyledger"):
        network.route_network_map(spark, data_dir, output_dir=tmp_path / "out")

    map_df = TableStore(spark, tmp_path / "out").read("route_network_map")
    assert map_df.select("line_wkt", "crs").collect() == [
        ("LINESTRING (2.0 1.5, 4.0 -3.0)", "EPSG:4326")
    ]
    assert "'Oak', 'Yew'" in caplog.text and "2 cities and 1 routes" in caplog.text


def test_subset_and_merge_keep_all_prepared_columns(spark, awkward_dir, tmp_path):
    store = TableStore(spark, tmp_path)
    report_tables.international_frequencies(spark, awkward_dir, output_dir=store.root)
    fleet.fleet_average_merge(spark, awkward_dir, output_dir=store.root)

    subset_df = store.read("international_flights")
    filtered_sql = prepared_sql.PREPARE_FILTERED
    assert_matches_sql(
        subset_df, f"{filtered_sql} WHERE route_type = 'International'", awkward_dir
    )
    assert_matches_sql(
        store.read("fleet_average_merge").select(*subset_df.columns),
        filtered_sql,
        awkward_dir,
    )


def test_punctuality_report_writes_display_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        flights=add_row_numbers(
            [make_flight(revenue_usd=1234567.5, delay_minutes=7.25)]
        ),
    )
    report_tables.punctuality_report(spark, data_dir, output_dir=tmp_path / "out")
    display_df = TableStore(spark, tmp_path / "out").read("punctuality_report_display")
    assert display_df.collect() == [("Domestic", "La timp", "$1,234,568", "7.3", 100)]


def test_overview_writes_kpi_display_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", flights=add_row_numbers([make_flight()] * 1200)
    )
    analysis_on_request(spark, data_dir, output_dir=tmp_path / "out")
    display_df = TableStore(spark, tmp_path / "out" / "requests" / "overview").read(
        "overview_kpis_display"
    )
    assert display_df.collect() == [
        ("1,200", "$24,000,000", "120,000", "4.00 / 5", "5.0")
    ]


def test_route_listing_contains_top_routes_by_revenue(spark, awkward_dir, tmp_path):
    routes.route_summary(spark, awkward_dir, output_dir=tmp_path)
    listing_df = TableStore(spark, tmp_path).read("route_summary_listing")
    assert [row.revenue_rank for row in listing_df.collect()] == list(range(1, 16))
