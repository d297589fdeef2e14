"""Tests on small synthetic tables with hand-computed results, independent of the library's SQL."""

from __future__ import annotations

import logging
import math

import pytest
from pytest import approx

from skyledger.operators import encoding
from skyledger.plans import (
    delay_prediction,
    labelling,
    network,
    prepared,
    quality,
    routes,
)
from skyledger.plans.csv_analysis import analysis_from_csv
from skyledger.streaming import corrections
from tests.support.invented import (
    csv_line,
    make_flight,
    make_message,
    add_row_numbers,
    write_tables,
)


def test_missing_values_are_imputed_before_computing_outlier_bounds(spark, tmp_path):
    # The median is 20. After imputation, the delays are 0 10 20 20 20 30 500: quartiles 15 and 25, IQR bounds 0 and 40.
    records = [
        make_flight(delay_minutes=delay)
        for delay in (0.0, 10.0, None, 20.0, math.nan, 30.0, 500.0)
    ]
    lines = [
        (1, line_no, line)
        for line_no, line in enumerate(["header", *map(csv_line, records), ""], 1)
    ]
    lines += [
        (2, 1, "header"),
        (2, 2, csv_line(make_flight(delay_minutes=900.0, passengers=None))),
        (3, 1, "header"),
    ]
    data_dir = write_tables(
        tmp_path, flights=add_row_numbers(records), flight_csv=lines
    )

    cleaned = prepared.prepare_imputed(spark, data_dir).orderBy("row_no").collect()

    assert [row.delay_minutes for row in cleaned] == [0, 10, 20, 20, 20, 30, 40]
    assert sorted(analysis_from_csv(spark, data_dir).collect()) == [
        (1, 7, 1, 140_000, 700, 4, 20),
        (2, 1, 0, 20_000, None, 4, 900),
        (3, 0, 0, None, None, None, None),
    ]


def test_full_outer_join_counts_unmatched_rows_from_both_sides(spark, tmp_path):
    records = [
        make_flight(departure_city=city) for city in ("Alder", "Alder ", "Birch", None)
    ]
    roles = [
        ("Alder", "Hub"),
        ("Alder", "Hub"),
        ("Alder", "Base"),
        ("Cedar", "Regional"),
    ]
    data_dir = write_tables(
        tmp_path, flights=add_row_numbers(records), city_roles=roles
    )

    assert set(routes.city_role_departures(spark, data_dir).collect()) == {
        ("Alder", "Hub", 4, 4),
        ("Alder", "Base", 2, 2),
        ("Birch", None, 1, 1),
        (None, None, 1, 1),
        ("Cedar", "Regional", 1, 0),
    }


def test_routes_with_equal_rounded_revenue_are_ranked_by_name(spark, tmp_path):
    revenues = {
        "Cedar": 10.0001,
        "Birch": 10.0,
        None: 10.0,
        "Alder": None,
        "Elm": 10.01,
    }
    records = [
        make_flight(departure_city=city, revenue_usd=revenue)
        for city, revenue in revenues.items()
    ] * 3

    ranked = routes.route_summary(
        spark, write_tables(tmp_path, flights=add_row_numbers(records))
    ).orderBy("revenue_rank")

    assert [row.departure_city for row in ranked.collect()] == [
        "Elm",
        None,
        "Birch",
        "Cedar",
        "Alder",
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(
    spark, tmp_path
):
    records = [
        make_flight(delay_minutes=delay) for delay in (0.0, 3.9, 4.0, 96.0, 100.0)
    ]

    bins = quality.measure_histograms(
        spark, write_tables(tmp_path, flights=add_row_numbers(records))
    ).filter("n_values > 0")

    actual = sorted(
        row[1:] for row in bins.filter("measure = 'delay_minutes'").collect()
    )
    assert actual == [(0, 0, 4, 2), (1, 4, 8, 1), (24, 96, 100, 2)]
    assert bins.filter("measure = 'passengers'").first()[1:] == approx(
        (12, 99.98, 100.02, 5)
    )


def test_upsert_breaks_timestamp_ties_by_highest_message_id(spark, tmp_path):
    history = [
        make_flight(flight_id=flight_id, passengers=n)
        for n, flight_id in enumerate("AAB")
    ]
    feed = [
        make_message(n, hours, flight_id="B", passengers=n)
        for n, hours in [(8, 2), (7, 2), (9, 1)]
    ]
    feed.append(make_message(5, 0, flight_id="C", passengers=None))

    current = corrections.upsert_flights(
        spark,
        write_tables(tmp_path, flights=add_row_numbers(history), flight_feed=feed),
    )

    actual = sorted(
        current.select("flight_id", "passengers", "change_kind", "message_id").collect()
    )
    assert actual == [
        ("A", 1, "kept", None),
        ("B", 8, "updated", 8),
        ("C", None, "inserted", 5),
    ]


@pytest.mark.parametrize(
    "inline_codes",
    [encoding.MAX_INLINE_CODES, 2],
    ids=["small dictionary", "large dictionary"],
)
def test_encodes_very_long_category_values(spark, tmp_path, monkeypatch, inline_codes):
    monkeypatch.setattr(encoding, "MAX_INLINE_CODES", inline_codes)
    records = [
        make_flight(),
        make_flight(weather_condition="Storm" * 12_000, on_time_status="Delayed"),
    ] * 10
    data_dir = write_tables(tmp_path, flights=add_row_numbers(records))

    def collect_column(df, name):
        return [row[name] for row in df.orderBy("row_no").collect()]

    design = labelling.reference_coding(spark, data_dir).filter(
        "variable = 'weather_condition'"
    )
    assert (
        collect_column(
            prepared.prepare_imputed(spark, data_dir), "weather_condition_enc"
        )
        == [0, 1] * 10
    )
    assert collect_column(design, "design_column") == [None, 1] * 10
    # Sixteen training rows at z = -1 and 1 give the slope b = 16 / (1 + exp(b)), which is 1.9657.
    probabilities = collect_column(
        delay_prediction.delay_classifier(spark, data_dir), "probability"
    )
    assert probabilities == approx([0.1229, 0.8771] * 10, abs=1e-4)


def test_warning_lists_all_cities_without_coordinates(spark, tmp_path, caplog):
    cities = [f"Town {n:03}" for n in range(200)]
    records = [make_flight(departure_city=city) for city in reversed(cities)]
    data_dir = write_tables(
        tmp_path, flights=add_row_numbers(records), city_coords=[("Birch", 1.0, 2.0)]
    )

    with caplog.at_level(logging.WARNING):
        network.route_network_map(spark, data_dir)

    assert caplog.text.split("'")[1::2] == cities
