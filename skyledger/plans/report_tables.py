"""Batch report frequency tables, summaries and chart data computed from filtered flights."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.display import format_thousands, format_dollars
from skyledger.functions.literals import map_literal
from skyledger.operators.columns import complete_cases
from skyledger.operators.correlation import pairwise_correlation_tests
from skyledger.operators.histograms import histogram_with_normal_fit
from skyledger.operators.profiling import basic_statistics
from skyledger.operators.sampling import sample_by_stratum, equal_quotas
from skyledger.operators.summaries import frequency_tables, summarise
from skyledger.plans.labelling import DELAY_LABEL, STATUS_LABEL
from skyledger.plans.treatments import read_filtered
from skyledger.schema import DEFAULT_SEED, MEASURES, ROW_KEY
from skyledger.settings import require_choice, require_positive
from skyledger.storage.store import TableStore

SUMMARY_MEASURES = ("delay_minutes", "revenue_usd", "passengers", "customer_rating")

# Each business measure is tested for correlation with each operating measure.
BUSINESS_MEASURES = (
    "revenue_usd",
    "delay_minutes",
    "passengers",
    "ticket_price_usd",
    "customer_rating",
)
OPERATING_MEASURES = ("fuel_consumption_liters", "flight_duration_minutes")

REVENUE_BIN_WIDTH = 50_000
SCATTER_POINTS = 500


def international_frequencies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return frequency tables of route type and on-time status label for international flights.

    Writes ``international_flights`` with all prepared columns.
    """
    return _tabulate_international(
        read_filtered(spark, data_dir), TableStore(spark, output_dir)
    )


def numeric_summary(
    spark: SparkSession, data_dir: str, *, measures: Sequence[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each requested measure."""
    require_choice("measure", measures, MEASURES)
    return basic_statistics(read_filtered(spark, data_dir), measures)


def punctuality_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report revenue, mean delay and passengers by route type and on-time status label.

    Writes ``punctuality_report`` and its formatted version, ``punctuality_report_display``.
    """
    return _publish_punctuality(
        read_filtered(spark, data_dir), TableStore(spark, output_dir)
    )


def route_type_delay_stats(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return revenue, delay and rating statistics by route type and delay category label.

    Writes ``route_type_delay_stats``.
    """
    statistics = _aggregate_by_route_type_and_delay(read_filtered(spark, data_dir))
    return TableStore(spark, output_dir).replace("route_type_delay_stats", statistics)


def revenue_by_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by route type, including refunds."""
    return _aggregate_by_route_type(read_filtered(spark, data_dir))


def correlation_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = BUSINESS_MEASURES,
    with_measures: Sequence[str] = OPERATING_MEASURES,
) -> DataFrame:
    """Test business measures for correlation with fuel and duration, using pairwise complete observations."""
    require_choice("measure", measures, MEASURES)
    require_choice("measure", with_measures, MEASURES)
    return pairwise_correlation_tests(
        read_filtered(spark, data_dir), list(product(measures, with_measures))
    )


def revenue_histogram_normal(
    spark: SparkSession, data_dir: str, *, width: float = REVENUE_BIN_WIDTH
) -> DataFrame:
    """Compute a fixed-width revenue histogram with each bin's expected percentage under a normal fit."""
    return histogram_with_normal_fit(
        read_filtered(spark, data_dir), "revenue_usd", width
    )


def scatter_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    points: int = SCATTER_POINTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample flights for a scatter plot of passengers against revenue, stratified by on-time status label.

    Sampling is uniform within each label and deterministic for a given seed, regardless of storage layout.
    """
    return _sample_scatter_points(read_filtered(spark, data_dir), points, seed)


def publish_report_tables(filtered: DataFrame, store: TableStore) -> None:
    """Write the result of each job in this module to a table named after the job, using default settings."""
    pairs = list(product(BUSINESS_MEASURES, OPERATING_MEASURES))
    _publish_punctuality(filtered, store)
    store.replace_all(
        {
            "international_frequencies": lambda: _tabulate_international(
                filtered, store
            ),
            "numeric_summary": basic_statistics(filtered, SUMMARY_MEASURES),
            "route_type_delay_stats": _aggregate_by_route_type_and_delay(filtered),
            "revenue_by_route_type": _aggregate_by_route_type(filtered),
            "correlation_tests": lambda: pairwise_correlation_tests(filtered, pairs),
            "revenue_histogram_normal": lambda: histogram_with_normal_fit(
                filtered, "revenue_usd", REVENUE_BIN_WIDTH
            ),
            "scatter_sample": lambda: _sample_scatter_points(
                filtered, SCATTER_POINTS, DEFAULT_SEED
            ),
        }
    )


def _tabulate_international(filtered: DataFrame, store: TableStore) -> DataFrame:
    """Write the international flights and return their frequency tables."""
    international = store.replace(
        "international_flights", filtered.filter("route_type = 'International'")
    )
    labels = {
        "route_type": F.col("route_type"),
        "on_time_status": STATUS_LABEL("on_time_status"),
    }
    return frequency_tables(international, labels)


def _publish_punctuality(filtered: DataFrame, store: TableStore) -> DataFrame:
    """Write the numeric and formatted punctuality reports, and return the stored numeric report."""
    group_keys = ["route_type", "status_label"]
    statistics = summarise(
        filtered.withColumn("status_label", STATUS_LABEL("on_time_status")),
        group_keys,
        total_revenue="sum(revenue_usd)",
        avg_delay="avg(delay_minutes)",
        total_passengers="sum(passengers)",
    )
    report = store.replace("punctuality_report", statistics)
    formatted_columns = {
        "total_revenue": format_dollars(F.col("total_revenue")),
        "avg_delay": format_thousands(F.col("avg_delay"), decimals=1),
    }
    store.replace("punctuality_report_display", report.withColumns(formatted_columns))
    return report


def _aggregate_by_route_type_and_delay(filtered: DataFrame) -> DataFrame:
    return summarise(
        filtered.withColumn("delay_label", DELAY_LABEL("delay_category")),
        ["route_type", "delay_label"],
        num_rows="count(*)",
        mean_revenue="avg(revenue_usd)",
        mean_delay="avg(delay_minutes)",
        mean_rating="avg(customer_rating)",
        n_revenue="count(revenue_usd)",
        min_revenue="min(revenue_usd)",
        max_revenue="max(revenue_usd)",
    )


def _aggregate_by_route_type(filtered: DataFrame) -> DataFrame:
    return summarise(filtered, ["route_type"], total_revenue="sum(revenue_usd)")


def _sample_scatter_points(filtered: DataFrame, points: int, seed: int) -> DataFrame:
    """Sample up to ``points`` flights with non-null revenue per status label, numbered in source order."""
    require_positive("points", points)
    labelled = complete_cases(filtered, ["revenue_usd"]).withColumn(
        "status_label", STATUS_LABEL("on_time_status")
    )
    allocate_quotas = partial(equal_quotas, count=points)
    sample = sample_by_stratum(
        labelled, ROW_KEY, "status_label", STATUS_LABEL.outcomes, allocate_quotas, seed
    )
    return labelled.filter(sample.is_drawn).select(
        "status_label",
        F.row_number()
        .over(Window.partitionBy("status_label").orderBy(ROW_KEY))
        .alias("draw_no"),
        ROW_KEY,
        "passengers",
        "revenue_usd",
        map_literal(sample.sizes, "bigint")[F.col("status_label")].alias("label_rows"),
    )
