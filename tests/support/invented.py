"""Builders for test input tables. All flights, cities and malformed CSV lines are synthetic test data."""

from __future__ import annotations

import csv
import io
import math
import random
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.schema import EXPORT_HEADER, MEASURES, RECORD_COLUMNS, RECORD_TYPES

_ARROW_TYPES = {
    "string": "string",
    "date": "string",
    "int": "int32",
    "double": "double",
}
_RECORD_ARROW_TYPES = {
    name: _ARROW_TYPES[data_type] for name, data_type in RECORD_TYPES.items()
}

SCHEMAS = {
    "flights": {"row_no": "int64", **_RECORD_ARROW_TYPES},
    "flight_feed": {
        "message_id": "int64",
        "sent_at": pa.timestamp("us", "UTC"),
        **_RECORD_ARROW_TYPES,
    },
    "flight_csv": {"file_id": "int64", "line_no": "int64", "line_text": "string"},
    "city_coords": {"city": "string", "lat": "double", "lon": "double"},
    "city_roles": {"city": "string", "role_name": "string"},
    "format_rules": {
        "rule_id": "int64",
        "target_column": "string",
        "match_text": "string",
        "range_low": "double",
        "range_high": "double",
        "is_other": "bool",
        "label_text": "string",
    },
}

FEED_START = datetime(2026, 1, 1, tzinfo=timezone.utc)

# The last two cities sort differently by code point than by UTF-16 code unit.
_CITIES = [
    "Alder",
    "Birch",
    "Cedar, North",
    "D'Elm",
    "Érable",
    "Érable",
    "Ａsh",
    "\U0001f332 Fir",
]
_EDGE_CASE_STRINGS = {
    "flight_id": [None, "", " F1"],
    "flight_date": [
        None,
        "",
        "2025-02-30",
        "2025-3-04",
        " 2025-03-04",
        "2025-03-04\n",
        "04/03/2025",
        "0001-01-01",
    ],
    "month_name": [None, "march", "MAY", "Mar", " March", "APRİL"],
    "day_of_week": [None, "nan", "Mon"],
    "departure_city": [None, "", "  ", " Alder", "alder", "Alder ", "Alder -> Birch"],
    "arrival_city": [
        None,
        "",
        "Birch ",
        'Oak "Old" ${spark.master} \\',
        "Birch (" + "long note " * 400 + ")",
    ],
    "route_type": [None, " International ", "international", ""],
    "aircraft_type": [None, " ", "Heron 2 ", "nan"],
    "delay_category": [None, "none", " Severe", "Unknown"],
    "on_time_status": [None, "", "Delayed ", "delayed", "Cancelled"],
    "weather_condition": [None, "nan", "", "Fog "],
    "passengers": [None, 0, -1],
    "seat_capacity": [None, 0],
}
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 30.0, 120.0]


def make_flight(**overrides) -> dict:
    """Build a flight record from default values and the given overrides."""
    defaults = (
        "F1",
        "2025-03-04",
        "March",
        "Tuesday",
        "Alder",
        "Birch",
        "Domestic",
        "Heron 2",
        90.0,
        100,
        150,
        66.7,
    )
    defaults += (200.0, 20_000.0, 5.0, "Minor", "On Time", "Clear", 3000.0, 7500.0, 4.0)
    return {**dict(zip(RECORD_COLUMNS, defaults, strict=True)), **overrides}


def make_message(message_id: int, hours: float, **overrides) -> dict:
    """Build a feed message sent the given number of hours after ``FEED_START``."""
    return make_flight(
        message_id=message_id, sent_at=FEED_START + timedelta(hours=hours), **overrides
    )


def add_row_numbers(records: Sequence[dict]) -> list[dict]:
    """Add a 1-based ``row_no`` to each record to match the flights table schema."""
    return [{**record, "row_no": row_no} for row_no, record in enumerate(records, 1)]


def csv_line(record: dict) -> str:
    """Serialise the record as a single line of the CSV export."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        record[name] for name in RECORD_COLUMNS
    )
    return buffer.getvalue().replace("\n", " ")


def write_tables(
    data_dir: Path, files: int = 1, **tables: Sequence[dict | tuple]
) -> str:
    """Append rows to each table in ``data_dir``, distributed round-robin across ``files`` new Parquet files."""
    for name, rows in tables.items():
        records = [
            row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row))
            for row in rows
        ]
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            table = pa.Table.from_pylist(
                records[part::files], pa.schema(list(SCHEMAS[name].items()))
            )
            pq.write_table(table, table_dir / f"{part}-{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list]:
    """Build all input tables with edge-case values, duplicates and key skew (a third of the flights share one key)."""
    rng = random.Random(7)
    records = [_make_random_flight(rng) for _ in range(900)]
    records += records[:30]
    row_numbers = sorted(rng.sample(range(-(2**24), 2**24), len(records) - 2)) + [
        2**50,
        2**63 - 1,
    ]
    messages = [
        make_message(
            2**40 - n, rng.randrange(90), **_make_random_flight(rng, first_id=600)
        )
        for n in range(300)
    ]
    return {
        "flights": [
            {**record, "row_no": row_no} for row_no, record in zip(row_numbers, records)
        ],
        "flight_feed": messages + messages[::7] + messages[:1] * 100,
        "flight_csv": _make_csv_lines(rng),
        "city_coords": [
            (city, 10.5 + n, -20.25 * n)
            for n, city in enumerate([*_CITIES[:5], "Unflown", ""])
        ],
        "city_roles": [
            *[
                ("Alder", "Hub"),
                ("Alder", "Hub"),
                ("Alder", "Base"),
                ("Birch  ", " Hub"),
                ("d'elm", "Regional"),
            ],
            *[("Unflown", "Regional"), (" ", "Hub"), ("", " "), ("Cedar, North", "")],
        ],
        "format_rules": [
            (9, "delay_minutes", None, None, 30.0, False, "Short"),
            (4, "delay_minutes", None, 0.0, 10.0, False, "Grace"),
            (11, "delay_minutes", "30", 120.0, None, False, "It's ${long}"),
            (2, "revenue_usd", None, None, None, True, "Other"),
            (1, "revenue_usd", None, None, None, True, "First fallback"),
            (30, "revenue_usd", None, 0.0, 30_000.0, False, "Thin"),
            (31, "passengers", None, None, None, False, "Any"),
            (20, "weather_condition", " Fog", None, None, False, "Poor"),
            (21, "weather_condition", "Storm", None, None, False, "Poor"),
            (22, "weather_condition", "", None, None, False, "Blank"),
            (23, "weather_condition", None, 0.0, 1.0, False, "Never"),
            (40, "row_no", None, None, None, True, "Ignored"),
            (41, "Revenue_USD", None, None, None, True, "Ignored"),
        ],
    }


def make_degenerate_tables() -> dict[str, list]:
    """Build all input tables with identical flight records in which several measures are entirely missing."""
    missing_measures = {
        "revenue_usd": math.nan,
        "seat_capacity": None,
        "customer_rating": None,
    }
    record = make_flight(
        **missing_measures, delay_minutes=0.1, route_type="International"
    )
    return {
        **make_edge_case_tables(),
        "flights": add_row_numbers([record] * 7),
        "flight_feed": [
            make_message(1, 0, delay_minutes=9.0),
            make_message(2, 0, flight_id="F2", **missing_measures),
        ],
        "flight_csv": [(1, 1, EXPORT_HEADER), (1, 2, csv_line(record))],
    }


def _make_random_flight(rng: random.Random, first_id: int = 0) -> dict:
    is_hot_key = rng.random() < 1 / 3
    weather = rng.choice(["Clear", "Clear", "Fog", "Storm"])
    duration = rng.choice([60, 300, 700]) + rng.randrange(90)
    delay = round(
        rng.expovariate(1 / {"Clear": 14, "Fog": 30, "Storm": 55}[weather])
        + duration / 60
        - 10
    )
    passengers = duration // 4 + rng.randrange(40, 90)
    price = round(duration * rng.uniform(0.8, 1.6), 2)
    record = make_flight(
        flight_id="F1" if is_hot_key else f"F{first_id + rng.randrange(700)}",
        flight_date=f"2025-{rng.randrange(3, 6):02d}-{rng.randrange(1, 29):02d}",
        month_name=rng.choice(["March", "April", "May"]),
        day_of_week=rng.choice(["Monday", "Friday", "Sunday"]),
        departure_city="Alder" if is_hot_key else rng.choice(_CITIES),
        arrival_city="Birch" if is_hot_key else rng.choice(_CITIES),
        route_type=rng.choice(["Domestic", "International"]),
        aircraft_type=rng.choice(["Heron 2", "Heron 4", "Swift"]),
        flight_duration_minutes=float(duration),
        passengers=passengers,
        seat_capacity=rng.choice([280, 320, 400]),
        load_factor_pct=round(rng.uniform(40, 100), 2),
        ticket_price_usd=price,
        revenue_usd=round(
            passengers * price * rng.choice([0.9, 1.0, 1.1] * 10 + [9.0]), 2
        ),
        delay_minutes=float(delay),
        delay_category=rng.choice(["None", "Minor", "Moderate", "Severe"]),
        on_time_status="Delayed" if delay > 15 else "On Time",
        weather_condition=weather,
        fuel_consumption_liters=float(duration * rng.randrange(38, 42)),
        co2_emissions_kg=round(duration * rng.uniform(95, 105), 1),
        customer_rating=round(rng.uniform(1, 5), 1),
    )
    for name in RECORD_COLUMNS:
        if rng.random() < 0.06:
            record[name] = rng.choice(_EDGE_CASE_STRINGS.get(name, _EDGE_CASE_NUMBERS))
    return record


def _make_csv_lines(rng: random.Random) -> list[tuple[int, int, str]]:
    valid_line = csv_line(make_flight())
    numeric_strings = [
        "n/a",
        "$219.00",
        "12,480.50",
        "1.25E+04",
        " +7 ",
        "7.",
        ".5",
        "1e999",
        "99999999999",
        "1d",
        "٣",
        "\t7",
    ]
    malformed = [
        "",
        "   ",
        "End of export",
        valid_line[:40],
        valid_line + ",extra",
        valid_line.replace(",", ";"),
        '"' + valid_line,
    ]
    malformed += [
        valid_line.replace("Alder", field)
        for field in ('Al"der', '"Al"der', ' "Alder"', '""', '""""', '","')
    ]
    files = {
        -3: [
            EXPORT_HEADER,
            *(csv_line(_make_random_flight(rng)) for _ in range(400)),
            valid_line,
            valid_line,
        ],
        2: [
            EXPORT_HEADER,
            *malformed,
            *(
                csv_line(make_flight(**dict.fromkeys(MEASURES, text)))
                for text in numeric_strings
            ),
        ],
        5: [EXPORT_HEADER],
        6: [
            EXPORT_HEADER.replace("Load_Factor_%", "Load Factor"),
            valid_line,
            csv_line(make_flight(passengers="many")),
        ],
        7: ['"unclosed,header', valid_line],
        8: ["", valid_line, "," * 20],
        2
        ** 40: [
            'a,"b ""c""",a,',
            "1,2025-01-31, ,x",
            "123456789012345678901234567890, 2025-02-28 ,,",
        ],
    }
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
