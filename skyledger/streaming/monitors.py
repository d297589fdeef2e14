"""Monitor the feed for flight delays and outliers. Redelivered messages are deduplicated."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.values import finite_or_null, utc_date
from skyledger.operators.quantiles import Quartiles, exact_quartiles
from skyledger.operators.small_tables import create_inline_table
from skyledger.operators.summaries import summarise
from skyledger.plans.quality import find_outlier_records
from skyledger.plans.treatments import with_delay_flag
from skyledger.schema import LONG_TAILED_MEASURES, MESSAGE_KEY
from skyledger.sources.tables import read_flights, stream_table
from skyledger.storage.store import TableStore
from skyledger.streaming.redeliveries import deduplicate_stream
from skyledger.streaming.runner import append_to_table, for_each_batch

PUNCTUALITY_TABLE = "daily_punctuality"
QUARTILE_TABLE = "alert_quartiles"
ALERT_TABLE = "outlier_alerts"


def stream_daily_punctuality(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate message count, mean delay and percentage delayed by UTC send date and weather condition.

    Overwrites ``daily_punctuality`` after each micro-batch.
    """
    messages = with_delay_flag(stream_table(spark, data_dir, "flight_feed")).select(
        MESSAGE_KEY,
        utc_date("sent_at").alias("sent_day"),
        "weather_condition",
        finite_or_null("delay_minutes").alias("delay_minutes"),
        "is_delayed",
    )
    daily_stats = summarise(
        deduplicate_stream(messages),
        ["sent_day", "weather_condition"],
        num_messages="count(*)",
        avg_delay="avg(delay_minutes)",
        delayed_pct="100 * avg(is_delayed)",
    )
    store = TableStore(spark, output_dir)
    for_each_batch(
        daily_stats,
        store,
        PUNCTUALITY_TABLE,
        partial(store.replace, PUNCTUALITY_TABLE),
        mode="complete",
    )
    return (
        store.read(PUNCTUALITY_TABLE)
        if store.has(PUNCTUALITY_TABLE)
        else spark.createDataFrame([], daily_stats.schema)
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming delay, revenue or fuel value outside the historical IQR fences.

    Historical quartiles are saved to ``alert_quartiles`` on the first run and never recomputed. Appends to
    ``outlier_alerts``. Deduplication state is kept only for alerts, not for every message.
    """
    feed = stream_table(spark, data_dir, "flight_feed")
    store = TableStore(spark, output_dir)
    if not store.has(QUARTILE_TABLE):
        historical_quartiles = exact_quartiles(
            read_flights(spark, data_dir), LONG_TAILED_MEASURES
        )
        rows = [
            (measure, *astuple(stats))
            for measure, stats in historical_quartiles.items()
        ]
        store.replace(
            QUARTILE_TABLE,
            create_inline_table(
                spark, rows, "measure string, q1 double, median double, q3 double"
            ),
        )
    quartiles = {
        row.measure: Quartiles(row.q1, row.median, row.q3)
        for row in store.read(QUARTILE_TABLE).collect()
    }
    alerts = deduplicate_stream(
        find_outlier_records(feed, quartiles, MESSAGE_KEY), [MESSAGE_KEY, "measure"]
    )
    return append_to_table(alerts, store, ALERT_TABLE)
