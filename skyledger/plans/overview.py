"""Dashboard KPIs and grouped statistics computed from cleaned flights.

Grouping keys are matched as exact strings, and rows with a null key are excluded. ``num_flights`` counts rows
with a non-null flight ID, while sums and means cover all rows in the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.display import format_thousands, format_dollars
from skyledger.functions.values import month_number
from skyledger.operators.correlation import correlation_triangle
from skyledger.operators.ordering import top_n_rows
from skyledger.operators.summaries import summarise, value_counts
from skyledger.plans.treatments import read_cleaned
from skyledger.schema import MEASURES
from skyledger.sources.tables import read_flights
from skyledger.storage.store import TableStore

TOP_ROUTES = 10

_HEADLINE_MEASURES = ("revenue_usd", "passengers", "delay_minutes", "customer_rating")


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count, total revenue, total passengers, mean rating and mean delay."""
    return _compute_kpis(read_cleaned(spark, data_dir, _HEADLINE_MEASURES))


def on_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per on-time status and its percentage of rows with a non-null status."""
    return _count_by_status(read_flights(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by full English month name, preserving the source spelling, in calendar order."""
    return _aggregate_by_month(read_cleaned(spark, data_dir, ["revenue_usd"]))


def revenue_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by aircraft type for the overview bar chart."""
    return _aggregate_by_aircraft(
        read_cleaned(spark, data_dir, ["revenue_usd"])
    ).select("aircraft_type", "total_revenue")


def aircraft_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight count, revenue, passengers, delay and rating by aircraft type."""
    return _aggregate_by_aircraft(read_cleaned(spark, data_dir, _HEADLINE_MEASURES))


def route_type_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, passengers, flight count and rating by route type and month."""
    return _aggregate_by_route_type_and_month(
        read_cleaned(spark, data_dir, ["revenue_usd", "passengers", "customer_rating"])
    )


def top_routes_by_revenue(
    spark: SparkSession, data_dir: str, *, routes: int = TOP_ROUTES
) -> DataFrame:
    """Rank the top routes by total revenue, compared to the nearest cent, breaking ties by route."""
    return _rank_routes_by_revenue(
        read_cleaned(spark, data_dir, ["revenue_usd"]), routes
    )


def delay_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight count and mean delay, revenue and rating per non-null delay category, including "None"."""
    return _aggregate_by_delay_category(
        read_cleaned(
            spark, data_dir, ["delay_minutes", "revenue_usd", "customer_rating"]
        )
    )


def weather_delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight count, mean delay and percentage of delayed flights per weather condition."""
    return _aggregate_by_weather(read_cleaned(spark, data_dir, ["delay_minutes"]))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson's r for each of the 45 measure pairs, or null if either measure is constant."""
    return correlation_triangle(read_cleaned(spark, data_dir, MEASURES), MEASURES)


def publish_overview(cleaned: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Write the overview tables: numeric and formatted KPIs, on-time counts, and revenue by month and aircraft."""
    tables = store.replace_all(
        {
            "overview_kpis": _compute_kpis(cleaned),
            "on_time_counts": _count_by_status(cleaned),
            "monthly_revenue": _aggregate_by_month(cleaned),
            "revenue_by_aircraft": _aggregate_by_aircraft(cleaned).select(
                "aircraft_type", "total_revenue"
            ),
        }
    )
    return {
        **tables,
        "overview_kpis_display": store.replace(
            "overview_kpis_display", _format_kpi_cards(tables["overview_kpis"])
        ),
    }


def publish_statistics(
    cleaned: DataFrame, store: TableStore, *, routes: int = TOP_ROUTES
) -> dict[str, DataFrame]:
    """Write the statistics tables: correlations and aggregates by route type, aircraft, route, delay and weather."""
    return store.replace_all(
        {
            "route_type_month_stats": _aggregate_by_route_type_and_month(cleaned),
            "aircraft_statistics": _aggregate_by_aircraft(cleaned),
            "top_routes_by_revenue": _rank_routes_by_revenue(cleaned, routes),
            "delay_category_profile": _aggregate_by_delay_category(cleaned),
            "weather_delay_share": _aggregate_by_weather(cleaned),
            "correlation_matrix": lambda: correlation_triangle(cleaned, MEASURES),
        }
    )


def _compute_kpis(cleaned: DataFrame) -> DataFrame:
    return cleaned.selectExpr(
        "count(*) AS total_flights",
        "sum(revenue_usd) AS total_revenue",
        "sum(passengers) AS total_passengers",
        "avg(customer_rating) AS avg_rating",
        "avg(delay_minutes) AS avg_delay",
    )


def _format_kpi_cards(kpis: DataFrame) -> DataFrame:
    return kpis.withColumns(
        {
            "total_flights": format_thousands(F.col("total_flights")),
            "total_revenue": format_dollars(F.col("total_revenue")),
            "total_passengers": format_thousands(F.col("total_passengers")),
            "avg_rating": F.concat(
                format_thousands(F.col("avg_rating"), decimals=2), F.lit(" / 5")
            ),
            "avg_delay": format_thousands(F.col("avg_delay"), decimals=1),
        }
    )


def _count_by_status(flights: DataFrame) -> DataFrame:
    return value_counts(flights, "on_time_status", count="num_flights")


def _aggregate_by_month(cleaned: DataFrame) -> DataFrame:
    totals = summarise(
        _with_month_order(cleaned),
        ["month_name", "month_order"],
        total_revenue="sum(revenue_usd)",
    )
    return totals.orderBy("month_order", "month_name")


def _aggregate_by_route_type_and_month(cleaned: DataFrame) -> DataFrame:
    statistics = summarise(
        _with_month_order(cleaned),
        ["route_type", "month_name", "month_order"],
        total_revenue="sum(revenue_usd)",
        avg_passengers="avg(passengers)",
        num_flights="count(flight_id)",
        avg_rating="avg(customer_rating)",
    )
    return statistics.orderBy("route_type", "month_order", "month_name")


def _aggregate_by_aircraft(cleaned: DataFrame) -> DataFrame:
    return summarise(
        cleaned,
        ["aircraft_type"],
        num_flights="count(flight_id)",
        total_revenue="sum(revenue_usd)",
        avg_revenue="avg(revenue_usd)",
        avg_passengers="avg(passengers)",
        avg_delay="avg(delay_minutes)",
        avg_rating="avg(customer_rating)",
    )


def _rank_routes_by_revenue(cleaned: DataFrame, routes: int) -> DataFrame:
    totals = summarise(cleaned, ["route"], total_revenue="sum(revenue_usd)")
    ranked = top_n_rows(
        totals, [F.round("total_revenue", 2).desc(), "route"], routes, "revenue_rank"
    )
    return ranked.select("route", "revenue_rank", "total_revenue")


def _aggregate_by_delay_category(cleaned: DataFrame) -> DataFrame:
    return summarise(
        cleaned,
        ["delay_category"],
        num_flights="count(flight_id)",
        avg_delay="avg(delay_minutes)",
        avg_revenue="avg(revenue_usd)",
        avg_rating="avg(customer_rating)",
    )


def _aggregate_by_weather(cleaned: DataFrame) -> DataFrame:
    return summarise(
        cleaned,
        ["weather_condition"],
        num_flights="count(flight_id)",
        avg_delay="avg(delay_minutes)",
        delayed_pct="100 * avg(is_delayed)",
    )


def _with_month_order(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("month_order", month_number("month_name"))
