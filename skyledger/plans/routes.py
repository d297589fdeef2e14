"""Route-level and city-level metrics computed from filtered flights.

A route is an ordered pair of cities. Routes with fewer than ``min_flights`` usable rows are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.columns import complete_cases, with_trimmed_text
from skyledger.operators.correlation import fit_lines_by_group
from skyledger.operators.ordering import with_row_number
from skyledger.operators.quantiles import sketched_quartiles_sql
from skyledger.operators.summaries import summarise
from skyledger.plans.fleet import profile_by_aircraft, with_fleet_averages
from skyledger.plans.revenue_models import fit_report_model
from skyledger.plans.treatments import read_filtered
from skyledger.schema import CITY_PAIR, MIN_ROUTE_FLIGHTS
from skyledger.settings import require_probability
from skyledger.sources.tables import read_table
from skyledger.storage.store import TableStore
from skyledger.storage.workspace import checkpoint

LISTED_ROUTES = 15
HUB_ROLE = "Hub"


def route_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_flights: int = MIN_ROUTE_FLIGHTS,
) -> DataFrame:
    """Aggregate flight count, revenue, delay and rating per route, and rank the routes by revenue.

    Null cities are kept as grouping keys. Writes ``route_summary`` and ``route_summary_listing``.
    """
    return publish_route_summary(
        read_filtered(spark, data_dir), TableStore(spark, output_dir), min_flights
    )


def route_scorecard(
    spark: SparkSession, data_dir: str, *, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Compute each route's flight count, revenue, delay rate, load ratio and revenue relative to the fleet mean.

    Also flags whether the route departs from a hub and whether both of its cities appear in ``city_coords``.
    """
    filtered = read_filtered(spark, data_dir)
    route_metrics = summarise(
        with_fleet_averages(filtered, checkpoint(profile_by_aircraft(filtered))),
        CITY_PAIR,
        num_flights="count(*)",
        total_revenue="sum(revenue_usd)",
        delayed_pct="100 * avg(is_delayed)",
        avg_load_ratio="avg(load_ratio)",
        avg_rev_vs_fleet="avg(rev_vs_fleet_avg)",
    ).filter(F.col("num_flights") >= min_flights)
    hubs = with_trimmed_text(read_table(spark, data_dir, "city_roles")).filter(
        F.col("role_name") == HUB_ROLE
    )
    city_coords = with_trimmed_text(read_table(spark, data_dir, "city_coords"))
    flagged = _with_city_flag(route_metrics, "departure_city", hubs, "from_hub")
    flagged = _with_city_flag(flagged, "departure_city", city_coords, "starts_on_map")
    flagged = _with_city_flag(flagged, "arrival_city", city_coords, "ends_on_map")
    return flagged.selectExpr(
        *route_metrics.columns, "from_hub", "starts_on_map AND ends_on_map AS is_mapped"
    )


def route_revenue_slopes(
    spark: SparkSession, data_dir: str, *, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Fit a linear regression of revenue on passengers per route to estimate marginal revenue per passenger."""
    regressions = fit_lines_by_group(
        read_filtered(spark, data_dir), CITY_PAIR, "passengers", "revenue_usd"
    )
    return regressions.filter(F.col("n_used") >= min_flights).selectExpr(
        *CITY_PAIR, "n_used", "slope", "intercept", "pearson_r * pearson_r AS r_squared"
    )


def routes_against_revenue_model(
    spark: SparkSession, data_dir: str, *, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Compare each route's actual revenue with the prediction from the batch report's network-wide regression."""
    filtered = read_filtered(spark, data_dir)
    model = fit_report_model(filtered)
    totals = summarise(
        model.with_residuals(
            complete_cases(filtered, [model.target, *model.predictors])
        ),
        CITY_PAIR,
        n_used="count(*)",
        actual_revenue="sum(actual)",
        expected_revenue="sum(fitted)",
        mean_residual="avg(residual)",
    )
    return totals.filter(F.col("n_used") >= min_flights)


def approx_route_delay_quartiles(
    spark: SparkSession,
    data_dir: str,
    *,
    min_flights: int = MIN_ROUTE_FLIGHTS,
    rank_error: float = 0.01,
) -> DataFrame:
    """Compute approximate delay quartiles per route, for an outlier-robust comparison of typical delays.

    Each estimate has a relative rank error of at most ``rank_error``; count, min and max are exact.
    """
    require_probability("rank_error", rank_error)
    delay_stats = summarise(
        complete_cases(read_filtered(spark, data_dir), ["delay_minutes"]),
        CITY_PAIR,
        n_values="count(*)",
        min_delay="min(delay_minutes)",
        quartiles=sketched_quartiles_sql("delay_minutes", rank_error),
        max_delay="max(delay_minutes)",
    )
    quartile_exprs = (
        "quartiles[0] AS q1",
        "quartiles[1] AS median_delay",
        "quartiles[2] AS q3",
    )
    eligible_routes = delay_stats.filter(F.col("n_values") >= min_flights)
    return eligible_routes.selectExpr(
        *CITY_PAIR, "n_values", "min_delay", *quartile_exprs, "max_delay"
    )


def city_role_departures(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count departures per city and role, including cities with no role and ``city_roles`` cities with no flights.

    Writes ``city_role_departures``. See :func:`count_departures_by_role` for the two count columns.
    """
    counts = count_departures_by_role(
        read_filtered(spark, data_dir), read_table(spark, data_dir, "city_roles")
    )
    return TableStore(spark, output_dir).replace("city_role_departures", counts)


def publish_route_summary(
    filtered: DataFrame, store: TableStore, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Write the ranked route summary and a listing of its top routes, and return the stored summary.

    Routes are ranked by total revenue rounded to the cent, with ties broken by city pair.
    """
    routes = summarise(
        filtered,
        CITY_PAIR,
        keep_null_keys=True,
        num_flights="count(*)",
        total_revenue="sum(revenue_usd)",
        avg_delay="avg(delay_minutes)",
        avg_rating="avg(customer_rating)",
    ).filter(F.col("num_flights") >= min_flights)
    ranked = with_row_number(
        routes, [F.round("total_revenue", 2).desc(), *CITY_PAIR], "revenue_rank"
    )
    summary = store.replace("route_summary", ranked)
    store.replace(
        "route_summary_listing", summary.orderBy("revenue_rank").limit(LISTED_ROUTES)
    )
    return summary


def count_departures_by_role(filtered: DataFrame, roles: DataFrame) -> DataFrame:
    """Compute row counts per city and role for a full outer join of flights and roles, pre-aggregating both sides.

    ``departures`` counts all joined rows: duplicate role rows multiply the flight count, and a city with no
    flights contributes its unmatched role rows. ``matched_flights`` counts only joined rows that have a flight.
    """
    group_keys = ["city", "role_name"]
    flight_counts = summarise(
        filtered.selectExpr("departure_city AS city"),
        ["city"],
        keep_null_keys=True,
        flights="count(*)",
    )
    role_counts = summarise(
        with_trimmed_text(roles), group_keys, keep_null_keys=True, listings="count(*)"
    )
    return summarise(
        flight_counts.join(role_counts, "city", "full"),
        group_keys,
        keep_null_keys=True,
        departures="sum(coalesce(flights, 1) * coalesce(listings, 1))",
        matched_flights="sum(coalesce(flights, 0) * coalesce(listings, 1))",
    )


def _with_city_flag(
    routes: DataFrame, end: str, city_lookup: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the city in column ``end`` appears in ``city_lookup``.

    The lookup is deduplicated so the join does not multiply rows.
    """
    cities = (
        city_lookup.select(F.col("city").alias(end))
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return routes.join(cities, end, "left").fillna({flag_col: False})
