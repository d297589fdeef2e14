"""Streaming jobs produce the same final result regardless of batching, redelivery and restarts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from skyledger.operators import encoding, lookups
from skyledger.plans.delay_monitoring import delay_model_monitoring
from skyledger.plans.delay_prediction import DEFAULT_PREDICTORS
from skyledger.plans.ingest_sql import CSV_REJECTED_LINES, IMPORT_FLIGHTS_CSV
from skyledger.plans.prepared_sql import PREPARE_NEW_FLIGHTS
from skyledger.plans.treatments_sql import parse_date_sql
from skyledger.schema import EXPORT_HEADER, MEASURES
from skyledger.sources import tables
from skyledger.storage.store import TableStore
from skyledger.streaming import (
    corrections,
    corrections_sql,
    csv_ingest,
    current_records,
    monitors,
    monitors_sql,
    scoring,
)
from skyledger.streaming.csv_ingest_sql import STREAM_CSV_INGEST
from skyledger.streaming.runner import STATE_SETTINGS
from tests.support import brute_force as brute
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    get_shuffle_subplans,
)
from tests.support.invented import (
    make_edge_case_tables,
    csv_line,
    make_flight,
    make_message,
    add_row_numbers,
    write_tables,
)
from tests.support.outage import SimulatedOutage, failing_write

FEED_JOBS = {
    corrections.upsert_flights: corrections_sql.UPSERT_FLIGHTS,
    corrections.incremental_aircraft_profile: corrections_sql.INCREMENTAL_AIRCRAFT_PROFILE,
    corrections.stream_route_summary: corrections_sql.STREAM_ROUTE_SUMMARY,
    monitors.stream_daily_punctuality: monitors_sql.STREAM_DAILY_PUNCTUALITY,
    monitors.stream_outlier_alerts: monitors_sql.STREAM_OUTLIER_ALERTS,
}


def run_over_two_deliveries(spark, job, base_dir):
    """Write shuffled messages in two overlapping deliveries and run the job after each one."""
    input_tables = make_edge_case_tables()
    messages = random.Random(1).sample(
        input_tables["flight_feed"], len(input_tables["flight_feed"])
    )
    data_dir = write_tables(
        base_dir / "in", flights=input_tables["flights"], flight_feed=messages[:250]
    )
    job(spark, data_dir, output_dir=base_dir / "out")
    write_tables(base_dir / "in", flight_feed=messages[200:])
    return job(spark, data_dir, output_dir=base_dir / "out"), data_dir


@pytest.mark.parametrize("job", FEED_JOBS)
def test_resume_does_not_lose_or_duplicate_records(spark, tmp_path, job):
    result, data_dir = run_over_two_deliveries(spark, job, tmp_path)
    assert_matches_sql(result, FEED_JOBS[job], data_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (corrections.upsert_flights, "current_flights_changes"),
        (corrections.incremental_aircraft_profile, "aircraft_records_totals"),
        (corrections.stream_route_summary, "route_records_totals"),
        (monitors.stream_daily_punctuality, monitors.PUNCTUALITY_TABLE),
    ],
)
def test_rerun_recovers_from_write_failure(
    spark, awkward_dir, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 2)
    with failing_write(table, after=1), pytest.raises(
        (SimulatedOutage, StreamingQueryException)
    ):
        job(spark, awkward_dir, output_dir=tmp_path)

    assert TableStore(spark, tmp_path).read(table).count() > 0
    assert_matches_sql(
        job(spark, awkward_dir, output_dir=tmp_path), FEED_JOBS[job], awkward_dir
    )


def test_snapshot_compaction_preserves_results(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(current_records, "BATCHES_PER_MERGE", 2)

    result = corrections.upsert_flights(
        spark, awkward_dir, output_dir=tmp_path, batches=3
    )

    assert_matches_sql(result, corrections_sql.UPSERT_FLIGHTS, awkward_dir)
    assert list(TableStore(spark, tmp_path).folders("current_flights")) == [0, 2]


def test_small_change_set_does_not_rewrite_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current_records, "BATCHES_PER_MERGE", 2)
    history = add_row_numbers([make_flight(flight_id=f"F{n}") for n in range(100)])
    feed = [
        make_message(n, n % 7, flight_id=f"F{96 + n % 6}", passengers=n)
        for n in range(40)
    ]
    data_dir = write_tables(tmp_path / "in", flights=history, flight_feed=feed)

    result = corrections.upsert_flights(
        spark, data_dir, output_dir=tmp_path / "out", batches=5
    )

    assert_matches_sql(result, corrections_sql.UPSERT_FLIGHTS, data_dir)
    store = TableStore(spark, tmp_path / "out")
    assert list(store.folders("current_flights")) == [0]
    assert list(store.folders("current_flights_merged_changes")) == [2, 4]


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (corrections.upsert_flights, "current_flights_changes"),
        (corrections.incremental_aircraft_profile, "aircraft_records_changes"),
    ],
)
def test_rerun_without_new_files_processes_no_batches(spark, tmp_path, job, log):
    feed = [make_message(1, 0), make_message(2, 5)]
    data_dir = write_tables(
        tmp_path / "input 100%",
        flights=add_row_numbers([make_flight()]),
        flight_feed=feed,
    )

    first, second = (
        job(spark, data_dir, output_dir=tmp_path / "out").collect() for _ in range(2)
    )

    assert first == second and list(
        TableStore(spark, tmp_path / "out").folders(log)
    ) == [1, 2]


def test_bucketed_snapshot_is_not_shuffled(
    spark, awkward_dir, tmp_path, session_setting, monkeypatch
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.adaptive.enabled", "false")
    session_setting("spark.sql.shuffle.partitions", "9")
    session_setting("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    result = corrections.upsert_flights(spark, awkward_dir, output_dir=tmp_path)
    records = corrections.current_flights(TableStore(spark, tmp_path))

    for df in (
        result,
        records.newer_than_stored(tables.read_table(spark, awkward_dir, "flight_feed")),
    ):
        assert "Bucketed: true" in get_physical_plan(df)
        assert not any("/current_flights/" in plan for plan in get_shuffle_subplans(df))
    assert_matches_sql(result, corrections_sql.UPSERT_FLIGHTS, awkward_dir)


def test_weekly_monitoring_matches_streaming_scores(spark, data_dir):
    latest_sql = f"""SELECT message_id, coalesce(on_time_status = 'Delayed', false)::INT AS is_delayed,
                        coalesce(date_trunc('week', {parse_date_sql("flight_date")})::DATE::TEXT, 'None') AS week
                 FROM flight_feed ANTI JOIN flights USING (flight_id) WHERE flight_id IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY sent_at DESC, message_id DESC) = 1"""
    flights = brute.query_to_pandas(latest_sql, data_dir).merge(
        scoring.stream_delay_scoring(spark, data_dir).toPandas()
    )
    expected = []
    for week, rows in flights.groupby("week"):
        probabilities, labels = (
            rows.dropna()[["probability", "is_delayed"]].to_numpy().T
        )
        means = (
            (probabilities.mean(), np.mean((probabilities > 0.5) == labels))
            if len(labels)
            else (None, None)
        )
        auc = brute.auc(probabilities, labels) if len(set(labels)) == 2 else None
        expected.append((week, len(rows), len(labels), int(labels.sum()), *means, auc))

    weekly_metrics = delay_model_monitoring(spark, data_dir).collect()

    assert_same_rows(
        [(str(week), *metrics) for week, *metrics in weekly_metrics], expected
    )


def test_records_without_an_id_are_quarantined_once(spark, tmp_path):
    _, data_dir = run_over_two_deliveries(spark, corrections.upsert_flights, tmp_path)
    expected = """SELECT 'flights' AS source, row_no AS source_key FROM flights WHERE flight_id IS NULL
                  UNION SELECT 'flight_feed', message_id FROM flight_feed WHERE flight_id IS NULL"""

    quarantined = TableStore(spark, tmp_path / "out").read_parts(
        corrections.QUARANTINE_TABLE
    )

    assert_matches_sql(quarantined.select("source", "source_key"), expected, data_dir)


def test_retracting_large_value_preserves_precision(spark, tmp_path):
    history = [
        make_flight(flight_id="A", revenue_usd=0.25),
        make_flight(flight_id="B", revenue_usd=1e30),
    ]
    history.append(make_flight(flight_id="C", aircraft_type="Swift"))
    feed = [
        make_message(1, 0, flight_id="B", revenue_usd=None),
        make_message(2, 5, flight_id="C", passengers=0),
    ]
    data_dir = write_tables(
        tmp_path, flights=add_row_numbers(history), flight_feed=feed
    )

    profile = corrections.incremental_aircraft_profile(spark, data_dir)

    assert profile.collect() == [("Heron 2", 2, 0.25, 5.0, 100.0, 0.25)]


@pytest.mark.parametrize(
    "inline_codes",
    [encoding.MAX_INLINE_CODES, 2],
    ids=["small dictionary", "large dictionary"],
)
def test_delay_scoring_uses_model_trained_on_history(
    spark, tmp_path, monkeypatch, inline_codes
):
    monkeypatch.setattr(encoding, "MAX_INLINE_CODES", inline_codes)
    write_tables(
        tmp_path / "in", flight_feed=[make_message(1, 0, aircraft_type="Never flown")]
    )

    result, data_dir = run_over_two_deliveries(
        spark, scoring.stream_delay_scoring, tmp_path
    )

    columns = [
        f"{name}_scaled" if name in MEASURES else name for name in DEFAULT_PREDICTORS
    ]
    history = brute.load_cleaned_flights(data_dir)
    messages = brute.query_to_pandas(f"{PREPARE_NEW_FLIGHTS} ORDER BY 1", data_dir)
    x_train = brute.numbers(history, columns)
    model = brute.fit_logistic_regression(
        brute.add_intercept(brute.standardise(x_train)),
        history.is_delayed.to_numpy(),
        1.0,
    )
    design = brute.add_intercept(
        (brute.numbers(messages, columns) - x_train.mean(axis=0)) / x_train.std(axis=0)
    )
    scores = result.orderBy("message_id").toPandas()
    assert scores.message_id.tolist() == messages.message_id.tolist()
    assert scores.probability.to_numpy() == approx(
        brute.predict_probabilities(design, model), abs=1e-7, nan_ok=True
    )
    assert result.where("message_id = 1").collect() == [(1, None, None)]
    assert result.where("NOT predicted <=> int(probability > 0.5)").isEmpty()


def test_messages_are_assigned_to_nearest_historical_centroid(spark, tmp_path):
    result, data_dir = run_over_two_deliveries(
        spark, scoring.stream_segment_assignment, tmp_path
    )

    columns = [f"{name}_scaled" for name in scoring.CENTRE_FEATURES]
    messages = brute.query_to_pandas(f"{PREPARE_NEW_FLIGHTS} ORDER BY 1", data_dir)
    centroids = np.array(
        [
            row.centre
            for row in sorted(
                result.select("cluster_id", "centre").distinct().collect()
            )
        ]
    )
    distances = brute.compute_pairwise_distances(
        brute.numbers(messages, columns), centroids
    )
    expected = zip(
        messages.message_id.tolist(),
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1),
    )
    assert_same_rows(result.drop("centre").collect(), expected)
    history = brute.numbers(brute.load_cleaned_flights(data_dir), columns)
    assert len(centroids) == 4
    assert np.sum(
        brute.compute_pairwise_distances(history, centroids).min(axis=1) ** 2
    ) <= 1.02 * brute.compute_best_kmeans_wcss(history, 4)


def test_history_changes_do_not_affect_stored_outlier_bounds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        flights=add_row_numbers([make_flight()]),
        flight_feed=[make_message(1, 0)],
    )
    assert monitors.stream_outlier_alerts(
        spark, data_dir, output_dir=tmp_path / "out"
    ).isEmpty()
    later_flights = [
        make_flight(row_no=row_no, delay_minutes=90.0) for row_no in range(2, 30)
    ]
    write_tables(
        tmp_path / "in",
        flights=later_flights,
        flight_feed=[make_message(2, 1, delay_minutes=90.0)],
    )

    alerts = monitors.stream_outlier_alerts(
        spark, data_dir, output_dir=tmp_path / "out"
    )

    assert alerts.collect() == [(2, "delay_minutes", "F1", 90.0, "high", 5.0)]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_csv_ingest_writes_no_duplicates_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 2)
    with failing_write(csv_ingest.AUDIT_TABLE, after=1), pytest.raises(
        StreamingQueryException
    ):
        csv_ingest.stream_csv_ingest(spark, awkward_dir, output_dir=tmp_path)

    audit_df = csv_ingest.stream_csv_ingest(spark, awkward_dir, output_dir=tmp_path)

    store = TableStore(spark, tmp_path)
    records = store.read_parts(csv_ingest.RECORD_TABLE).drop("file_id", "line_no")
    assert_matches_sql(audit_df, STREAM_CSV_INGEST, awkward_dir)
    assert_matches_sql(records, IMPORT_FLIGHTS_CSV, awkward_dir)
    assert_matches_sql(
        store.read_parts(csv_ingest.QUARANTINE_TABLE), CSV_REJECTED_LINES, awkward_dir
    )


def test_csv_ingest_picks_up_new_files_in_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "in" / "flight_csv"
    landing_dir.mkdir(parents=True)

    def run_ingest():
        audit_df = csv_ingest.stream_csv_ingest(
            spark, str(landing_dir.parent), output_dir=tmp_path / "out"
        )
        return sorted(row[1:5] for row in audit_df.collect())

    assert run_ingest() == []
    # The blank line, the footer and the invalid date are synthetic test inputs.
    (landing_dir / "a.csv").write_text(
        "\n".join([EXPORT_HEADER, csv_line(make_flight()), "", "End of export"])
    )
    assert run_ingest() == [(1, 1, 1, 0)]
    (landing_dir / "b.csv").write_text(
        f"{EXPORT_HEADER}\r\n{csv_line(make_flight(flight_date='soon'))}\r\n"
    )
    (landing_dir / "c.csv").write_text(EXPORT_HEADER)
    assert run_ingest() == [(0, 0, 0, 0), (1, 0, 0, 1), (1, 1, 1, 0)]


@pytest.mark.parametrize("job", [*FEED_JOBS, scoring.stream_delay_scoring])
def test_handles_empty_feed_directory(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, flights=add_row_numbers([make_flight(flight_id=None)])
    )
    (tmp_path / "flight_feed.parquet").mkdir()
    assert job(spark, data_dir).isEmpty()
