"""Incrementally maintain tables as new flights and corrections arrive. A later message replaces a flight's record."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.operators.small_tables import create_inline_table
from skyledger.plans.treatments import carrying_passengers
from skyledger.schema import (
    CITY_PAIR,
    MESSAGE_KEY,
    MIN_ROUTE_FLIGHTS,
    RECORD_COLUMNS,
    ROW_KEY,
)
from skyledger.settings import require_positive
from skyledger.sources.tables import TABLE_SCHEMAS, read_flights, stream_table
from skyledger.storage.store import TableStore
from skyledger.streaming.current_records import CurrentRecords
from skyledger.streaming.live_totals import IncrementalAggregates
from skyledger.streaming.new_files import rows_of_new_files
from skyledger.streaming.runner import for_each_batch

QUARANTINE_TABLE = "unidentified_records"
PROFILE_TABLE = "live_aircraft_profile"
ROUTE_TABLE = "live_route_summary"

# A message backlog is applied in this many batches, so that an interruption loses only part of the work.
DEFAULT_BATCHES = 2


def upsert_flights(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Idempotently upsert the feed into the stored flights, keeping one current record per flight.

    The first run creates ``current_flights`` from the flights table. Records without a flight id cannot be matched
    and are quarantined in ``unidentified_records``. Later runs read only new feed files.
    """
    history = read_flights(spark, data_dir)
    store = TableStore(spark, output_dir)
    flights = current_flights(store)
    with rows_of_new_files(
        data_dir, "flight_feed", store, f"{flights.name}_files"
    ) as new_messages:
        message_batches, *_ = run_concurrently(
            spark,
            lambda: _split_by_sent_time(new_messages, batches),
            lambda: flights.create(history),
            lambda: _quarantine_unidentified(history, new_messages, store),
        )
        for messages in message_batches:
            flights.apply(messages)
    return flights.read().drop("sent_at")


def incremental_aircraft_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the profile of each aircraft type from the feed. Reruns are idempotent.

    The profile covers current records with passengers. A correction retracts the flight's previous contribution.
    Overwrites ``live_aircraft_profile`` after the initial load and after each batch of new feed files.
    """
    store = TableStore(spark, output_dir)
    measures = ("revenue_usd", "delay_minutes", "passengers")
    records = CurrentRecords(
        store,
        "aircraft_records",
        ("flight_id", "aircraft_type", *measures),
        logs_replaced=True,
    )
    aggregates = IncrementalAggregates(
        records, carrying_passengers, ["aircraft_type"], measures
    )

    def publish() -> DataFrame:
        profile = (
            aggregates.refresh()
            .filter("aircraft_type IS NOT NULL")
            .selectExpr(
                "aircraft_type",
                "num_rows",
                "avg_revenue_usd AS avg_revenue",
                "avg_delay_minutes AS avg_delay",
                "avg_passengers AS avg_pax",
                "sum_revenue_usd AS sum_revenue",
            )
        )
        return store.replace(PROFILE_TABLE, profile)

    records.create(read_flights(spark, data_dir))
    profile = publish()
    with rows_of_new_files(
        data_dir, "flight_feed", store, f"{records.name}_files"
    ) as new_messages:
        for messages in _split_by_sent_time(new_messages, batches):
            records.apply(messages)
            profile = publish()
    return profile


def stream_route_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_flights: int = MIN_ROUTE_FLIGHTS,
) -> DataFrame:
    """Maintain flight count, revenue, delay and rating per route from the feed; corrections replace earlier records.

    The summary covers the feed's current records with passengers; a null city is a valid grouping key.
    Overwrites ``live_route_summary`` after each micro-batch.
    """
    feed = stream_table(spark, data_dir, "flight_feed")
    store = TableStore(spark, output_dir)
    measures = ("revenue_usd", "delay_minutes", "customer_rating")
    columns = ("flight_id", *CITY_PAIR, "passengers", *measures)
    records = CurrentRecords(store, "route_records", columns, logs_replaced=True)
    aggregates = IncrementalAggregates(
        records, carrying_passengers, CITY_PAIR, measures
    )

    def publish() -> DataFrame:
        summary = (
            aggregates.refresh()
            .filter(F.col("num_rows") >= min_flights)
            .selectExpr(
                *CITY_PAIR,
                "num_rows AS num_flights",
                "sum_revenue_usd AS total_revenue",
                "avg_delay_minutes AS avg_delay",
                "avg_customer_rating AS avg_rating",
            )
        )
        return store.replace(ROUTE_TABLE, summary)

    def process_batch(messages: DataFrame, _batch_id: int) -> None:
        records.apply(messages)
        publish()

    records.create(history=create_inline_table(spark, [], TABLE_SCHEMAS["flights"]))
    for_each_batch(
        feed.select(*records.columns, "sent_at", MESSAGE_KEY),
        store,
        ROUTE_TABLE,
        process_batch,
    )
    return store.read(ROUTE_TABLE) if store.has(ROUTE_TABLE) else publish()


def current_flights(store: TableStore) -> CurrentRecords:
    """Return the table maintained by :func:`upsert_flights`, for reading or applying further messages."""
    return CurrentRecords(store, "current_flights", RECORD_COLUMNS)


def _split_by_sent_time(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split messages into equal ``sent_at`` intervals, so a feed stored roughly in time order is read only once."""
    require_positive("batches", batches)
    min_ts, max_ts = feed.selectExpr(
        "min(unix_micros(sent_at))", "max(unix_micros(sent_at))"
    ).first()
    if min_ts is None:
        return []
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // batches))
        for i in range(batches + 1)
    ]
    return [
        feed.filter((F.col("sent_at") >= start) & (F.col("sent_at") < end))
        for start, end in pairwise(bounds)
    ]


def _quarantine_unidentified(
    history: DataFrame, feed: DataFrame, store: TableStore
) -> None:
    """Quarantine records with a null flight id, tagged with source and source key, skipping any already stored."""

    def select_unidentified(records: DataFrame, source: str, key: str) -> DataFrame:
        tagged_df = records.select(
            F.lit(source).alias("source"),
            F.col(key).alias("source_key"),
            *RECORD_COLUMNS,
        )
        return tagged_df.filter("flight_id IS NULL")

    messages = select_unidentified(feed, "flight_feed", MESSAGE_KEY).distinct()
    quarantine_df = select_unidentified(history, "flights", ROW_KEY).union(messages)
    if store.has(QUARANTINE_TABLE):
        quarantine_df = messages.join(
            store.read_parts(QUARANTINE_TABLE), ["source", "source_key"], "left_anti"
        )
    store.append(
        QUARANTINE_TABLE, quarantine_df, store.last_number(QUARANTINE_TABLE) + 1
    )
