"""Compute average revenue per aircraft type and compare each filtered flight against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.lookups import attach_lookup
from skyledger.operators.summaries import summarise
from skyledger.plans.treatments import read_filtered
from skyledger.schema import ROW_KEY
from skyledger.storage.store import TableStore

_PROFILE_FIGURES = {
    "avg_revenue": "avg(revenue_usd)",
    "avg_delay": "avg(delay_minutes)",
    "avg_pax": "avg(passengers)",
    "sum_revenue": "sum(revenue_usd)",
}


def aircraft_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a lookup table of each aircraft type's mean revenue, delay and passengers, and its total revenue.

    Writes ``aircraft_profile``.
    """
    return publish_profile(
        read_filtered(spark, data_dir), TableStore(spark, output_dir)
    )


def fleet_average_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Left-join flights to the aircraft profile and compare each flight's revenue with the mean for its type.

    Flights with a null aircraft type are kept. Writes ``fleet_average_merge`` with all prepared columns, and
    ``aircraft_profile``.
    """
    filtered = read_filtered(spark, data_dir)
    store = TableStore(spark, output_dir)
    enriched = store.replace(
        "fleet_average_merge",
        with_fleet_averages(filtered, publish_profile(filtered, store)),
    )
    flight_columns = (ROW_KEY, "flight_id", "route", "aircraft_type", "revenue_usd")
    return enriched.select(*flight_columns, *_PROFILE_FIGURES, "rev_vs_fleet_avg")


def fleet_average_join(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each flight with a non-null aircraft type, joined to that type's mean revenue.

    Writes ``fleet_average_join`` and ``aircraft_profile``.
    """
    filtered = read_filtered(spark, data_dir)
    store = TableStore(spark, output_dir)
    enriched = with_fleet_averages(filtered, publish_profile(filtered, store))
    return store.replace(
        "fleet_average_join", select_fleet_revenue_comparison(enriched)
    )


def profile_by_aircraft(filtered: DataFrame) -> DataFrame:
    """Compute the row count, averages and total revenue per aircraft type."""
    return summarise(
        filtered, ["aircraft_type"], num_rows="count(*)", **_PROFILE_FIGURES
    )


def publish_profile(filtered: DataFrame, store: TableStore) -> DataFrame:
    """Write the result of :func:`profile_by_aircraft` and return the stored table."""
    return store.replace("aircraft_profile", profile_by_aircraft(filtered))


def with_fleet_averages(filtered: DataFrame, profile: DataFrame) -> DataFrame:
    """Join the aggregates from a stored or checkpointed profile and add ``rev_vs_fleet_avg``."""
    enriched = attach_lookup(
        filtered, profile, "aircraft_type", weight="num_rows", spread_by=ROW_KEY
    )
    return enriched.withColumn("rev_vs_fleet_avg", F.expr("revenue_usd - avg_revenue"))


def select_fleet_revenue_comparison(enriched: DataFrame) -> DataFrame:
    """Select flight and fleet average revenue from :func:`with_fleet_averages` output, dropping null aircraft types."""
    flights_with_type = enriched.filter("aircraft_type IS NOT NULL")
    return flights_with_type.selectExpr(
        ROW_KEY, "flight_id", "route", "revenue_usd", "avg_revenue AS fleet_avg_revenue"
    )
