"""End-to-end batch report: from the CSV export to one directory of derived tables, summaries, models and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.concurrency import run_concurrently
from skyledger.plans.contents import publish_manifest
from skyledger.plans.delay_effects import publish_stepwise
from skyledger.plans.fleet import (
    select_fleet_revenue_comparison,
    publish_profile,
    with_fleet_averages,
)
from skyledger.plans.ingest import publish_import
from skyledger.plans.labelling import REVENUE_BAND
from skyledger.plans.prepared import FILTERED_TABLE
from skyledger.plans.quality import get_first_rows
from skyledger.plans.quick_clusters import publish_quick_clusters
from skyledger.plans.report_tables import publish_report_tables
from skyledger.plans.revenue_models import publish_report_regression
from skyledger.plans.routes import count_departures_by_role, publish_route_summary
from skyledger.plans.treatments import filter_flights
from skyledger.schema import ROW_KEY
from skyledger.sources.csv_lines import read_export_lines
from skyledger.sources.tables import read_table
from skyledger.storage.store import TableStore

# The manifest lists tables that depend only on the input data. It excludes previews, samples and model search results.
MANIFEST_TABLES = (
    FILTERED_TABLE,
    "international_frequencies",
    "aircraft_profile",
    "fleet_average_merge",
    "fleet_average_join",
    "route_summary",
    "numeric_summary",
    "punctuality_report",
    "route_type_delay_stats",
    "correlation_tests",
    "revenue_regression_anova",
    "revenue_histogram_normal",
    "revenue_by_route_type",
    "city_role_departures",
)

# Row limits for the report's table previews.
IMPORT_PREVIEW_ROWS = 10
MERGE_PREVIEW_ROWS = 12
CITY_PREVIEW_ROWS = 20


def batch_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Import the CSV export, filter it once, and write all batch report tables to one directory.

    Returns the ``report_contents`` manifest, with the row count and revenue total of each main table. An interrupted
    run leaves no partially written tables and is safe to rerun. ``csv_path`` points to an export outside ``data_dir``.
    """
    lines_df = read_export_lines(spark, data_dir, csv_path)
    roles_df = read_table(spark, data_dir, "city_roles")
    store = TableStore(spark, output_dir)
    flights_df = publish_import(lines_df, store)
    filtered_df = store.replace(FILTERED_TABLE, filter_flights(flights_df))
    run_concurrently(
        spark,
        lambda: publish_stepwise(filtered_df, store),
        lambda: publish_quick_clusters(filtered_df, store),
        lambda: publish_report_regression(filtered_df, store),
        lambda: publish_report_tables(filtered_df, store),
        lambda: publish_route_summary(filtered_df, store),
        lambda: _publish_fleet(filtered_df, store),
        lambda: _publish_cities(filtered_df, roles_df, store),
        lambda: store.replace(
            "imported_listing", get_first_rows(flights_df, IMPORT_PREVIEW_ROWS)
        ),
    )
    return publish_manifest("report_contents", MANIFEST_TABLES, store)


def _publish_fleet(filtered_df: DataFrame, store: TableStore) -> None:
    merged_df = store.replace(
        "fleet_average_merge",
        with_fleet_averages(filtered_df, publish_profile(filtered_df, store)),
    )
    preview_df = (
        merged_df.select(
            ROW_KEY,
            "flight_id",
            "route",
            "aircraft_type",
            "revenue_usd",
            "avg_revenue",
            "rev_vs_fleet_avg",
        )
        .orderBy("aircraft_type", ROW_KEY)
        .limit(MERGE_PREVIEW_ROWS)
        .withColumn("revenue_band", REVENUE_BAND("revenue_usd"))
    )
    store.replace_all(
        {
            "fleet_average_join": select_fleet_revenue_comparison(merged_df),
            "fleet_average_listing": preview_df,
        }
    )


def _publish_cities(
    filtered_df: DataFrame, roles_df: DataFrame, store: TableStore
) -> None:
    departures_df = store.replace(
        "city_role_departures", count_departures_by_role(filtered_df, roles_df)
    )
    store.replace(
        "city_role_listing",
        departures_df.orderBy("city", "role_name").limit(CITY_PREVIEW_ROWS),
    )
