"""Format numbers and geometries as strings for reports and maps. Nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longitude and latitude in degrees on WGS 84.
MAP_CRS = "EPSG:4326"


def format_thousands(value: Column, decimals: int = 0) -> Column:
    """Format a number with thousands separators, rounding half away from zero, e.g. ``1,234.6``."""
    # Adding zero turns -0.0 into 0.0, which prints without a sign.
    return F.format_number(F.round(value, decimals) + 0.0, decimals)


def format_dollars(value: Column) -> Column:
    """Format an amount in whole dollars, e.g. ``$1,235`` or ``-$80``."""
    prefix = F.when(F.round(value) < 0, "-$").otherwise("$")
    return F.concat(prefix, format_thousands(F.abs(value)))


def point_wkt(lon: str, lat: str) -> Column:
    """Build a well-known text (WKT) point."""
    return F.concat(F.lit("POINT ("), _format_coordinates(lon, lat), F.lit(")"))


def line_wkt(start_lon: str, start_lat: str, end_lon: str, end_lat: str) -> Column:
    """Build a well-known text (WKT) linestring between two points."""
    start = _format_coordinates(start_lon, start_lat)
    end = _format_coordinates(end_lon, end_lat)
    return F.concat(F.lit("LINESTRING ("), start, F.lit(", "), end, F.lit(")"))


def _format_coordinates(lon: str, lat: str) -> Column:
    return F.concat(F.col(lon).cast("string"), F.lit(" "), F.col(lat).cast("string"))
