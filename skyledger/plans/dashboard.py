"""Dashboard jobs: refresh every section from the CSV export, or rerun one section with custom settings."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.concurrency import run_concurrently
from skyledger.plans.contents import publish_manifest
from skyledger.plans.delay_prediction import publish_classifier
from skyledger.plans.ingest import NUMBERED_TABLE, publish_import
from skyledger.plans.network import publish_network, read_coordinates
from skyledger.plans.overview import publish_overview, publish_statistics
from skyledger.plans.prepared import CLEANED_TABLE, publish_cleaned
from skyledger.plans.quality import publish_quality
from skyledger.plans.revenue_models import publish_regression
from skyledger.plans.segments import publish_segments
from skyledger.settings import require_choice, get_default_settings
from skyledger.sources.csv_lines import read_export_lines
from skyledger.sources.tables import read_flights
from skyledger.storage.store import TableStore

# Each function writes its section's tables and returns them, main table first. Its keyword-only parameters
# are the section's settings.
SECTIONS = {
    "overview": publish_overview,
    "quality": publish_quality,
    "statistics": publish_statistics,
    "map": publish_network,
    "segments": publish_segments,
    "regression": publish_regression,
    "classifier": publish_classifier,
}

# The manifest lists tables that depend only on the input data. It excludes model tables, which also depend on settings.
MANIFEST_TABLES = (
    CLEANED_TABLE,
    "data_quality_report",
    "describe_measures",
    "outlier_report",
    "measure_histograms",
    "overview_kpis",
    "on_time_counts",
    "monthly_revenue",
    "aircraft_statistics",
    "route_type_month_stats",
    "top_routes_by_revenue",
    "delay_category_profile",
    "weather_delay_share",
    "correlation_matrix",
    "city_points",
    "unmapped_cities",
    "route_network_map",
    "top_routes_by_flights",
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Import the CSV export, clean it once, and write the tables for every dashboard section.

    Returns the ``dashboard_contents`` manifest, with the row count and revenue total of each main table. An interrupted
    run leaves no partially written tables and is safe to rerun. ``csv_path`` points to an export outside ``data_dir``.
    """
    lines_df = read_export_lines(spark, data_dir, csv_path)
    coordinates_df = read_coordinates(spark, data_dir)
    store = TableStore(spark, output_dir)
    flights_df = publish_import(lines_df, store)
    cleaned_df = publish_cleaned(flights_df, store)
    inputs = {"quality": [flights_df], "map": [cleaned_df, coordinates_df]}
    tasks = [
        partial(publish, *inputs.get(name, [cleaned_df]), store)
        for name, publish in SECTIONS.items()
    ]
    run_concurrently(spark, *tasks)
    return publish_manifest("dashboard_contents", MANIFEST_TABLES, store)


def analysis_on_request(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    section: str = "overview",
    **settings: Any,
) -> DataFrame:
    """Rerun one dashboard section with user-specified columns, target or model settings.

    Reuses the cleaned table in ``output_dir``, building it from the flights table first if it does not exist.
    Output is written to ``requests/<section>`` under ``output_dir``, so the dashboard tables are not overwritten.
    Returns the section's main table.
    """
    _validate_request(section, settings)
    store = TableStore(spark, output_dir)

    def load_flights() -> DataFrame:
        return (
            store.read(NUMBERED_TABLE)
            if store.has(NUMBERED_TABLE)
            else read_flights(spark, data_dir)
        )

    if section == "quality":
        inputs = [load_flights()]
    else:
        lookups = [read_coordinates(spark, data_dir)] if section == "map" else []
        cleaned_df = (
            store.read(CLEANED_TABLE)
            if store.has(CLEANED_TABLE)
            else publish_cleaned(load_flights(), store)
        )
        inputs = [cleaned_df, *lookups]
    output_tables = SECTIONS[section](
        *inputs, TableStore(spark, store.path("requests", section)), **settings
    )
    return next(iter(output_tables.values()))


def _validate_request(section: str, settings: dict[str, Any]) -> None:
    require_choice("section", [section], SECTIONS)
    supported = get_default_settings(SECTIONS[section])
    if unknown := ", ".join(name for name in settings if name not in supported):
        raise ValueError(
            f"The {section} section has no setting {unknown}; it has: {', '.join(supported) or 'none'}."
        )
