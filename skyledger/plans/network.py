"""Route map tables: coordinate coverage and geometries for the cities and routes served.

City names are matched exactly. Flights are aggregated to one row per city pair before any join, which limits
skew: a hub contributes only one row per destination.
"""

from __future__ import annotations

import logging
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.display import MAP_CRS, line_wkt, point_wkt
from skyledger.functions.values import concat_strict
from skyledger.operators.columns import complete_cases
from skyledger.operators.ordering import top_n_rows, with_row_number
from skyledger.operators.summaries import summarise
from skyledger.plans.treatments import read_cleaned
from skyledger.schema import CITY_PAIR, ROUTE_SEPARATOR
from skyledger.sources.tables import read_flights, read_table
from skyledger.storage.store import TableStore
from skyledger.storage.workspace import checkpoint

logger = logging.getLogger(__name__)

BUSIEST_ROUTES = 15

# Number of flights per unit of line width, and the lower bound on that width.
FLIGHTS_PER_LINE_WIDTH = 10
MIN_LINE_WIDTH = 0.5

# Maximum number of unmapped cities per log line; the stored table has the full list.
_CITIES_PER_LOG_LINE = 50


def route_network_map(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build one line per served city pair that has coordinates, with its flight count, cleaned revenue and width.

    Writes ``route_network_map`` and ``city_points`` in EPSG:4326, ``unmapped_cities``, ``network_size`` and
    ``top_routes_by_flights``. Logs a warning for cities without coordinates.
    """
    coordinates = read_coordinates(spark, data_dir)
    cleaned = read_cleaned(spark, data_dir, ["revenue_usd"])
    return publish_network(cleaned, coordinates, TableStore(spark, output_dir))[
        "route_network_map"
    ]


def top_routes_by_flights(
    spark: SparkSession, data_dir: str, *, routes: int = BUSIEST_ROUTES
) -> DataFrame:
    """Rank the busiest routes that have coordinates, breaking ties by departure and arrival city."""
    city_pairs = _aggregate_city_pairs(read_cleaned(spark, data_dir, ["revenue_usd"]))
    return _rank_busiest_routes(
        _build_route_lines(city_pairs, read_coordinates(spark, data_dir)), routes
    )


def city_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point geometry for every departure or arrival city that has coordinates."""
    return _build_city_points(
        _aggregate_city_pairs(read_flights(spark, data_dir)),
        read_coordinates(spark, data_dir),
    )


def unmapped_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the served cities without coordinates in code point order, with their departure and arrival counts."""
    return _find_unmapped_cities(
        _aggregate_city_pairs(read_flights(spark, data_dir)),
        read_coordinates(spark, data_dir),
    )


def network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities and routes served, and how many of them have coordinates."""
    city_pairs = checkpoint(
        _aggregate_city_pairs(read_flights(spark, data_dir)).select(
            *CITY_PAIR, "num_rows"
        )
    )
    return _compute_coverage(city_pairs, read_coordinates(spark, data_dir))


def publish_network(
    cleaned: DataFrame,
    coordinates: DataFrame,
    store: TableStore,
    *,
    routes: int = BUSIEST_ROUTES,
) -> dict[str, DataFrame]:
    """Write the map tables: lines and points with their ``crs``, unmapped cities, coverage and busiest routes."""
    city_pairs = checkpoint(_aggregate_city_pairs(cleaned))
    route_lines = _build_route_lines(city_pairs, coordinates)
    stored = store.replace_all(
        {
            "route_network_map": route_lines.withColumn("crs", F.lit(MAP_CRS)),
            "city_points": _build_city_points(city_pairs, coordinates).withColumn(
                "crs", F.lit(MAP_CRS)
            ),
            "unmapped_cities": lambda: _find_unmapped_cities(city_pairs, coordinates),
            "network_size": _compute_coverage(city_pairs, coordinates),
            "top_routes_by_flights": _rank_busiest_routes(route_lines, routes),
        }
    )
    _log_coverage(stored["network_size"], stored["unmapped_cities"])
    return {name: table.drop("crs") for name, table in stored.items()}


def read_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of latitude and longitude by city."""
    return read_table(spark, data_dir, "city_coords")


def _aggregate_city_pairs(flights: DataFrame) -> DataFrame:
    """Aggregate flights by city pair. Pairs with one null city are kept, since the other city is still served."""
    return summarise(
        flights,
        CITY_PAIR,
        keep_null_keys=True,
        num_rows="count(*)",
        num_flights="count(flight_id)",
        total_revenue="sum(revenue_usd)",
    )


def _aggregate_cities(city_pairs: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, departure_city, num_rows, 0L, arrival_city, 0L, num_rows) AS (city, leaving, landing)"
    return summarise(
        city_pairs.selectExpr(unpivot_expr),
        ["city"],
        departures="sum(leaving)",
        arrivals="sum(landing)",
    )


def _build_city_points(city_pairs: DataFrame, coordinates: DataFrame) -> DataFrame:
    served_cities = coordinates.join(_aggregate_cities(city_pairs), "city", "left_semi")
    return served_cities.withColumn("point_wkt", point_wkt("lon", "lat"))


def _find_unmapped_cities(city_pairs: DataFrame, coordinates: DataFrame) -> DataFrame:
    return with_row_number(
        _aggregate_cities(city_pairs).join(coordinates, "city", "left_anti"),
        ["city"],
        "list_position",
    )


def _with_coordinates(
    city_pairs: DataFrame, coordinates: DataFrame, how: str
) -> DataFrame:
    departures = coordinates.selectExpr(
        "city AS departure_city", "lat AS dep_lat", "lon AS dep_lon"
    )
    arrivals = coordinates.selectExpr(
        "city AS arrival_city", "lat AS arr_lat", "lon AS arr_lon"
    )
    return city_pairs.join(departures, "departure_city", how).join(
        arrivals, "arrival_city", how
    )


def _build_route_lines(city_pairs: DataFrame, coordinates: DataFrame) -> DataFrame:
    width = F.greatest(
        F.lit(MIN_LINE_WIDTH), F.col("num_flights") / FLIGHTS_PER_LINE_WIDTH
    )
    return _with_coordinates(city_pairs, coordinates, "inner").select(
        *CITY_PAIR,
        concat_strict(CITY_PAIR, ROUTE_SEPARATOR).alias("route"),
        "num_flights",
        "total_revenue",
        "dep_lat",
        "dep_lon",
        "arr_lat",
        "arr_lon",
        width.alias("line_width"),
        line_wkt("dep_lon", "dep_lat", "arr_lon", "arr_lat").alias("line_wkt"),
    )


def _rank_busiest_routes(route_lines: DataFrame, routes: int) -> DataFrame:
    ranked = top_n_rows(
        route_lines, [F.desc("num_flights"), *CITY_PAIR], routes, "flights_rank"
    )
    return ranked.select("flights_rank", "route", "num_flights", "total_revenue")


def _compute_coverage(city_pairs: DataFrame, coordinates: DataFrame) -> DataFrame:
    cities = _aggregate_cities(city_pairs).join(coordinates, "city", "left")
    routes = _with_coordinates(
        complete_cases(city_pairs, CITY_PAIR), coordinates, "left"
    )
    coverage_flags = cities.selectExpr(
        "true AS is_city", "lat IS NOT NULL AS is_mapped"
    ).union(routes.selectExpr("false", "dep_lat IS NOT NULL AND arr_lat IS NOT NULL"))
    return coverage_flags.selectExpr(
        "count_if(is_city) AS flown_cities",
        "count_if(is_city AND is_mapped) AS mapped_cities",
        "count_if(NOT is_city) AS flown_routes",
        "count_if(NOT is_city AND is_mapped) AS mapped_routes",
    )


def _log_coverage(coverage: DataFrame, unmapped: DataFrame) -> None:
    counts = coverage.first()
    logger.info(
        "The map shows %d cities and %d routes.",
        counts.mapped_cities,
        counts.mapped_routes,
    )
    if num_unmapped := counts.flown_cities - counts.mapped_cities:
        logger.warning(
            "%d flown cities lack coordinates; unmapped_cities lists them.",
            num_unmapped,
        )
        for batch in batched(
            unmapped.orderBy("list_position").toLocalIterator(), _CITIES_PER_LOG_LINE
        ):
            logger.warning(
                "Without coordinates: %s", ", ".join(repr(row.city) for row in batch)
            )
