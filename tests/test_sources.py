"""Tests for CSV ingestion, table storage and the shared folder. The malformed CSV lines are synthetic."""

from __future__ import annotations

import gzip
import logging
from datetime import date
from types import SimpleNamespace

import pytest

from skyledger.operators.lookups import attach_lookup
from skyledger.plans import ingest
from skyledger.plans.csv_analysis import analysis_from_csv
from skyledger.schema import EXPORT_HEADER
from skyledger.sources import csv_guessing, csv_lines
from skyledger.sources.csv_lines import read_csv_lines, with_row_numbers
from skyledger.sources.tables import read_flights
from skyledger.storage.store import (
    RETAINED_VERSIONS_SETTING,
    VERSION_POINTER,
    TableStore,
)
from skyledger.storage.workspace import SHARED_FOLDER_SETTING, get_shared_folder
from skyledger.streaming import csv_ingest
from tests.support.invented import csv_line, make_flight, write_tables
from tests.support.outage import SimulatedOutage, failing_write


def write_csv_export(folder, *files: list[str]) -> str:
    lines = [
        (file_id, line_no, line)
        for file_id, file in enumerate(files, 1)
        for line_no, line in enumerate(file, 1)
    ]
    return write_tables(folder, flight_csv=lines)


def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "700")
    session_setting("spark.sql.files.openCostInBytes", "1")
    content = "".join(f"{line_no}\r\n" for line_no in range(1, 1001))
    (tmp_path / "long.csv").write_text(content, newline="")
    (tmp_path / "short.csv").write_text("1\n2")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))

    lines = (
        with_row_numbers(read_csv_lines(spark, str(tmp_path)))
        .orderBy("file_id", "line_no")
        .collect()
    )

    assert all(line.line_no == int(line.line_text) for line in lines)
    assert [line.row_no for line in lines] == list(range(1, 2003))


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest.import_flights_csv, ("imported_flights", "quarantined_lines")),
        (
            csv_ingest.stream_csv_ingest,
            (csv_ingest.RECORD_TABLE, csv_ingest.QUARANTINE_TABLE),
        ),
    ],
)
def test_no_lines_are_lost_when_split_size_changes(
    spark, tmp_path, session_setting, monkeypatch, job, tables
):
    (tmp_path / "flight_csv").mkdir()
    body = [
        "cut" if n % 100 == 0 else csv_line(make_flight(flight_id=str(n)))
        for n in range(2, 1001)
    ]
    (tmp_path / "flight_csv" / "export.csv").write_text(
        "\n".join([EXPORT_HEADER, *body])
    )
    session_setting("spark.sql.files.maxPartitionBytes", "50000")

    def resize_splits_and_attach_lookup(df, *args):
        for session in (spark, df.sparkSession):
            session.conf.set("spark.sql.files.maxPartitionBytes", "17000")
        return attach_lookup(df, *args)

    monkeypatch.setattr(csv_lines, "attach_lookup", resize_splits_and_attach_lookup)
    store = TableStore(spark, tmp_path / "out")
    job(spark, str(tmp_path), output_dir=store.root)

    valid_df, invalid_df = map(store.read, tables)
    assert valid_df.count() == 989 and sorted(
        row.line_no for row in invalid_df.collect()
    ) == list(range(100, 1001, 100))


def test_analysis_runs_on_explicit_csv_path(spark, tmp_path):
    csv_file = tmp_path / "week [1] {final}.txt"
    csv_file.write_text(
        "\n".join(
            [
                "any header",
                *(csv_line(make_flight(flight_id=name)) for name in "CAB"),
                "footer",
            ]
        )
    )

    def run(**settings):
        return analysis_from_csv(
            spark,
            str(tmp_path / "no tables"),
            **{"csv_path": str(csv_file), **settings},
        )

    assert [row[1:3] for row in run().collect()] == [(3, 1)]
    assert [
        row.flight_id
        for row in run(analysis="first_rows_preview").orderBy("row_no").collect()
    ] == [*"CAB"]
    assert run(analysis="numeric_summary", measures=["passengers"]).first()[:3] == (
        "passengers",
        3,
        100.0,
    )
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        run(csv_path=str(tmp_path / "gone.csv"))
    with pytest.raises(ValueError, match="Unknown analysis"):
        run(analysis="upsert_flights")


def test_empty_export_folder_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "flight_csv").mkdir()
    with pytest.raises(FileNotFoundError, match="CSV input is missing"):
        ingest.import_flights_csv(spark, str(tmp_path), output_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()

    (tmp_path / "flight_csv" / "quiet_day.csv").write_text(EXPORT_HEADER)

    assert ingest.import_flights_csv(spark, str(tmp_path)).isEmpty()


def test_table_folder_without_files_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "flights.parquet" / "month=1").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="flights is missing"):
        read_flights(spark, str(tmp_path))


def test_import_reports_header_mismatches_and_quarantines_malformed_lines(
    spark, tmp_path, caplog
):
    record = csv_line(make_flight(delay_category="None"))
    data_dir = write_csv_export(
        tmp_path / "in",
        [EXPORT_HEADER.replace("Date", "Day"), record, "  ", "End of export"],
    )
    store = TableStore(spark, tmp_path / "out")

    with caplog.at_level(logging.WARNING):
        imported_df = ingest.import_flights_csv(spark, data_dir, output_dir=store.root)

    assert [row.asDict() for row in imported_df.collect()] == [
        make_flight(delay_category="None", flight_date=date(2025, 3, 4))
    ]
    assert store.read("header_differences").collect() == [(1, 2, "Date", "Day")]
    assert store.read("quarantined_lines").collect() == [
        (1, 1, "unexpected_header", None, EXPORT_HEADER.replace("Date", "Day")),
        (1, 4, "too_few_fields", 1, "End of export"),
    ]
    assert "headers differ" in caplog.text

    ingest.import_flights_csv(
        spark, data_dir, output_dir=store.root, null_tokens=["None"]
    )

    assert store.read("imported_flights").select("delay_category").collect() == [
        (None,)
    ]


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    standard = ["Seats,Load_%,Day,Code,Serial", "1,2,2025-01-31,007,1", "cut"]
    reordered = [
        "Load_%,Seats,Code,Serial,Day,Note,Note",
        f'2.5, 3 ,x,{10**30},,"a ""b""",',
    ]
    misspelt = ["Seats,Load pct", "4,7"]
    data_dir = write_csv_export(
        tmp_path / "in", standard, standard[:1], reordered, misspelt
    )
    store = TableStore(spark, tmp_path / "out")

    ingest.guess_csv_schema(
        spark, data_dir, output_dir=store.root, aliases=["load PCT=Load_%"]
    )

    df = store.read("guessed_records").select(
        "seats", "load__", "day", "code", "note", "note#7", "serial"
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
        "string",
        "string",
    ]
    assert sorted(df.collect()) == [
        (1, 2.0, date(2025, 1, 31), "007", None, None, "1"),
        (3, 2.5, None, "x", 'a "b"', None, str(10**30)),
        (4, 7.0, None, None, None, None, None),
    ]


def test_distinct_header_names_map_to_separate_columns(spark, tmp_path):
    data_dir = write_csv_export(
        tmp_path / "in",
        ["id,revenue", "1,50"],
        ["id,revenue", "2,60"],
        ["id,gate", "3,17"],
    )

    ingest.guess_csv_schema(spark, data_dir, output_dir=tmp_path / "out")

    df = (
        TableStore(spark, tmp_path / "out")
        .read("guessed_records")
        .select("id", "revenue", "gate")
    )
    assert sorted(df.collect()) == [(1, 50, None), (2, 60, None), (3, None, 17)]


def test_schema_inference_reports_and_preserves_all_fields_of_wide_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_guessing, "TYPED_COLUMNS", 20)
    column_names = ["n" * 60_000, *(f"c{n}" for n in range(1, 5001))]
    wide_lines = [",".join(column_names), ",".join(map(str, range(5001)))]
    data_dir = write_csv_export(
        tmp_path / "in", wide_lines, ["id,revenue", "1,50", "2,60"]
    )

    report_df = ingest.guess_csv_schema(spark, data_dir, output_dir=tmp_path / "out")

    first, *rest = (
        TableStore(spark, tmp_path / "out")
        .read("guessed_records")
        .orderBy("file_id", "line_no")
        .collect()
    )
    assert report_df.count() == 5003 and [(row.id, row.revenue) for row in rest] == [
        (1, 50),
        (2, 60),
    ]
    fields = first.asDict() | first[csv_guessing.OTHER_FIELDS]
    assert [int(fields[name]) for name in column_names] == list(range(5001))


def test_version_pointer_tracks_latest_and_retention_keeps_preexisting_versions(
    spark, tmp_path
):
    store = TableStore(spark.newSession(), tmp_path)
    store.replace("numbers", store.spark.range(1))
    store.spark.conf.set(RETAINED_VERSIONS_SETTING, "2")

    for size in range(2, 6):
        store.replace("numbers", store.spark.range(size))

    current_version_path = (
        tmp_path / "numbers" / (tmp_path / "numbers" / VERSION_POINTER).read_text()
    )
    assert spark.read.parquet(str(current_version_path)).count() == 5
    assert (
        list(store.folders("numbers")) == [0, 3, 4]
        and len(store.superseded("numbers")) == 2
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    previous_df = store.replace("numbers", spark.range(3))
    with failing_write("numbers"), pytest.raises(SimulatedOutage):
        store.replace("numbers", spark.range(5))
    assert store.read("numbers").count() == 3

    store.replace("numbers", store.read("numbers").filter("id > 0"))

    assert (previous_df.count(), store.read("numbers").count()) == (3, 2)


def test_appending_same_part_is_idempotent(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for part_number in (0, 1, 1):
        store.append("numbers", spark.range(3), part_number)
    assert (
        store.read_parts("numbers").count(),
        store.read_parts("numbers", after=0).count(),
    ) == (6, 3)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished table numbers"):
        TableStore(spark, tmp_path).read("numbers")


def test_output_path_defaults_to_shared_folder(spark):
    first = TableStore(spark)
    second = TableStore(spark)
    assert first.root != second.root and first.root.startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
