"""Preprocessing for the three views of flight records used by jobs. None of them removes duplicates.

*Loaded* flights are the raw records with NaN, infinities and invalid dates replaced by null. They feed the
data quality reports.

*Cleaned* flights feed the dashboard. All records are kept and strings are unchanged. Missing measures are
imputed with the median; delay, revenue and fuel are then clipped to 1.5 interquartile ranges (IQR) beyond
their quartiles.

*Filtered* flights feed the batch report and include only flights with passengers. Strings are trimmed,
and no values are imputed or clipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.values import (
    flag_equals,
    safe_divide,
    concat_strict,
    concat_non_null,
    shifted_log,
    strict_cast,
    sum_of_roots,
)
from skyledger.operators.columns import with_finite_values, with_trimmed_text
from skyledger.operators.preparation import PreprocessingModel
from skyledger.schema import (
    CITY_PAIR,
    DELAYED_STATUS,
    LONG_TAILED_MEASURES,
    ROUTE_SEPARATOR,
    ROW_KEY,
)
from skyledger.sources.tables import read_flights


def normalise_flights(flights: DataFrame) -> DataFrame:
    """Return the loaded flights, nulling non-finite values and date strings that are not valid yyyy-MM-dd dates."""
    normalised = with_finite_values(flights)
    if ("flight_date", "string") in flights.dtypes:
        return normalised.withColumn("flight_date", strict_cast("flight_date", "date"))
    return normalised


def with_delay_flag(flights: DataFrame) -> DataFrame:
    """Add ``is_delayed``: 1 if ``on_time_status`` exactly matches ``DELAYED_STATUS``, otherwise 0."""
    return flights.withColumn(
        "is_delayed", flag_equals("on_time_status", DELAYED_STATUS)
    )


def fit_cleaning(flights: DataFrame, features: Sequence[str]) -> PreprocessingModel:
    """Fit imputation values, clipping bounds and label encodings for these measures and ``<category>_enc`` columns."""
    return PreprocessingModel.learn(flights, features, clipped=LONG_TAILED_MEASURES)


def clean_flights(flights: DataFrame, preprocessor: PreprocessingModel) -> DataFrame:
    """Apply the preprocessing model and add ``is_delayed`` and ``route`` (null if either city is null)."""
    cleaned = with_delay_flag(preprocessor.clean(flights, ROW_KEY))
    return cleaned.withColumn("route", concat_strict(CITY_PAIR, ROUTE_SEPARATOR))


def read_cleaned(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Read the flights and clean only the given features, so that fitting scans no other columns."""
    flights = read_flights(spark, data_dir)
    return clean_flights(flights, fit_cleaning(flights, features))


def carrying_passengers(records: DataFrame) -> DataFrame:
    """Filter to records with passengers and normalise them, trimming spaces and converting empty strings to null."""
    return normalise_flights(with_trimmed_text(records.filter("passengers > 0")))


def filter_flights(flights: DataFrame) -> DataFrame:
    """Return the filtered flights with derived columns; ``route`` concatenates the non-null cities."""
    derived_columns = {
        "route": concat_non_null(CITY_PAIR, ROUTE_SEPARATOR),
        "delay_log": shifted_log("delay_minutes"),
        "load_ratio": safe_divide("passengers", "seat_capacity"),
        "composite_ops_index": sum_of_roots(LONG_TAILED_MEASURES),
    }
    return with_delay_flag(carrying_passengers(flights).withColumns(derived_columns))


def read_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights table and apply :func:`filter_flights`."""
    return filter_flights(read_flights(spark, data_dir))
