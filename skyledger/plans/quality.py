"""Profile the raw flights before cleaning: missing values, ranges, distributions and outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.values import month_number
from skyledger.operators import profiling
from skyledger.operators.histograms import Distributions
from skyledger.operators.quantiles import (
    Quartiles,
    approximate_quartiles,
    exact_quartiles,
)
from skyledger.operators.summaries import summarise
from skyledger.plans.treatments import normalise_flights
from skyledger.schema import LONG_TAILED_MEASURES, MEASURES, ROW_KEY
from skyledger.settings import require_choice, require_positive, require_probability
from skyledger.sources.tables import read_flights
from skyledger.storage.store import TableStore

CHARTED_MEASURES = ("revenue_usd", "delay_minutes", "customer_rating", "passengers")
HISTOGRAM_BINS = 25
PREVIEW_ROWS = 20


def data_quality_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report each column's type and missing values; NaN, infinities and invalid dates count as missing.

    Writes ``data_quality_report``, along with ``first_rows_preview``, ``describe_measures``, ``outlier_report``,
    ``zscore_boxplots``, ``measure_histograms`` and ``measure_densities``.
    """
    return publish_quality(
        read_flights(spark, data_dir), TableStore(spark, output_dir)
    )["data_quality_report"]


def first_rows_preview(
    spark: SparkSession, data_dir: str, *, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first records in source order, before cleaning."""
    return normalise_flights(get_first_rows(read_flights(spark, data_dir), rows))


def describe_measures(
    spark: SparkSession, data_dir: str, *, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each measure's count, mean, sample standard deviation, min, max and exact quartiles."""
    flights = _read_measures(spark, data_dir, measures)
    return profiling.describe(flights, exact_quartiles(flights, measures))


def outlier_report(
    spark: SparkSession, data_dir: str, *, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each measure's exact quartiles, IQR fences, and the count and percentage of outlier rows."""
    flights = _read_measures(spark, data_dir, measures)
    return _summarise_outliers(flights, exact_quartiles(flights, measures))


def approx_quartile_fences(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = MEASURES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate each measure's quartiles in one or two scans, and count the values outside their IQR fences.

    ``rank_error`` bounds the relative rank error of the quartiles. Counts are exact for the resulting fences.
    """
    require_probability("rank_error", rank_error)
    flights = _read_measures(spark, data_dir, measures)
    quartiles = approximate_quartiles(flights, measures, rank_error)
    return profiling.outlier_summary(flights, quartiles).drop("iqr", "outlier_pct")


def outlier_flights(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = LONG_TAILED_MEASURES,
) -> DataFrame:
    """Return flights whose delay, revenue or fuel is outside the IQR fences, with one row per outlier value."""
    flights = _read_measures(spark, data_dir, measures)
    return find_outlier_records(flights, exact_quartiles(flights, measures), ROW_KEY)


def zscore_boxplots(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = LONG_TAILED_MEASURES,
) -> DataFrame:
    """Return box plot statistics as z-scores so that measures with different units can share an axis."""
    flights = _read_measures(spark, data_dir, measures)
    return profiling.standardised_boxplots(flights, exact_quartiles(flights, measures))


def measure_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = CHARTED_MEASURES,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute an equal-width histogram from each measure's min to its max, including empty bins."""
    require_positive("bins", bins)
    return Distributions.scan(
        _read_measures(spark, data_dir, measures), measures
    ).histograms(bins)


def measure_densities(
    spark: SparkSession, data_dir: str, *, measures: Sequence[str] = CHARTED_MEASURES
) -> DataFrame:
    """Evaluate each measure's Gaussian kernel density estimate at 200 points, to overlay on its histogram."""
    return Distributions.scan(
        _read_measures(spark, data_dir, measures), measures
    ).densities()


def calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by the months parsed from ``flight_date`` and ``month_name`` to identify mismatches.

    An unparseable date or month name produces a null month.
    """
    # Aggregate by the raw values first so that only the few distinct combinations need parsing.
    date_columns = ["flight_date", "month_name"]
    raw_counts = summarise(
        read_flights(spark, data_dir),
        date_columns,
        keep_null_keys=True,
        copies="count(*)",
    )
    parsed_counts = normalise_flights(raw_counts).withColumns(
        {
            "date_month": F.month("flight_date"),
            "named_month": month_number("month_name"),
        }
    )
    month_pairs = summarise(
        parsed_counts,
        ["date_month", "named_month"],
        keep_null_keys=True,
        num_rows="sum(copies)",
        first_date="min(flight_date)",
        last_date="max(flight_date)",
    )
    return month_pairs.withColumn("agrees", F.expr("date_month = named_month"))


def publish_quality(
    flights: DataFrame,
    store: TableStore,
    *,
    charted: Sequence[str] = CHARTED_MEASURES,
    boxed: Sequence[str] = LONG_TAILED_MEASURES,
    bins: int = HISTOGRAM_BINS,
    rows: int = PREVIEW_ROWS,
) -> dict[str, DataFrame]:
    """Write the data quality tables: missing values, row preview, statistics, outliers, histograms and densities.

    ``charted`` selects the measures for histograms and density curves; ``boxed`` selects those for box plots.
    """
    require_choice("measure", charted, MEASURES)
    require_choice("measure", boxed, MEASURES)
    require_positive("bins", bins)
    require_positive("rows", rows)
    quartiles, distributions = run_concurrently(
        store.spark,
        lambda: exact_quartiles(flights, MEASURES),
        lambda: Distributions.scan(flights, charted),
    )
    return store.replace_all(
        {
            "data_quality_report": profiling.missing_value_report(
                normalise_flights(flights.drop(ROW_KEY))
            ),
            "first_rows_preview": lambda: normalise_flights(
                get_first_rows(flights, rows)
            ),
            "describe_measures": profiling.describe(flights, quartiles),
            "outlier_report": _summarise_outliers(flights, quartiles),
            "zscore_boxplots": profiling.standardised_boxplots(
                flights, {name: quartiles[name] for name in boxed}
            ),
            "measure_histograms": distributions.histograms(bins),
            "measure_densities": distributions.densities(),
        }
    )


def get_first_rows(flights: DataFrame, rows: int) -> DataFrame:
    """Return the records with the lowest ``row_no`` values, for a small preview.

    The cutoff is computed from that column alone, so the other columns are read only where the filter matches.
    """
    require_positive("rows", rows)
    [max_row_no] = (
        flights.select(ROW_KEY).orderBy(ROW_KEY).limit(rows).agg(F.max(ROW_KEY)).first()
    )
    return flights.filter(F.col(ROW_KEY) <= max_row_no).orderBy(ROW_KEY).limit(rows)


def find_outlier_records(
    df: DataFrame, quartiles: Mapping[str, Quartiles], key: str
) -> DataFrame:
    """Return each outlier value with its record key, flight ID, side (low or high) and the IQR fence it crossed."""
    outliers = profiling.outlier_rows(df, quartiles, keep=[key, "flight_id"])
    return outliers.select(
        key, "measure", "flight_id", "measure_value", "side", "fence"
    )


def _summarise_outliers(
    flights: DataFrame, quartiles: Mapping[str, Quartiles]
) -> DataFrame:
    return profiling.outlier_summary(flights, quartiles).drop(
        "n_values", "median_value"
    )


def _read_measures(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    require_choice("measure", measures, MEASURES)
    return read_flights(spark, data_dir)
