"""Map column values to display labels, rule-based labels and design matrix columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.labels import RangeLabels, ValueLabels
from skyledger.operators.encoding import dummy_encode
from skyledger.operators.format_rules import count_by_label
from skyledger.plans.treatments import read_filtered
from skyledger.schema import CATEGORICAL_EFFECTS, RECORD_COLUMNS, ROW_KEY
from skyledger.sources.tables import read_flights, read_table

# Display labels for the batch report, which is in Romanian.
DELAY_LABEL = ValueLabels(
    {
        "None": "Fara intarziere",
        "Minor": "Intarziere minora",
        "Moderate": "Intarziere moderata",
        "Severe": "Intarziere severa",
    },
    other="Necunoscut",
)
STATUS_LABEL = ValueLabels(
    {"On Time": "La timp", "Delayed": "Intarziat"}, other="Alt status"
)
DELAY_BAND = RangeLabels({30: "Sub 30 min", 120: "30-119 min"}, top="120+ min")
REVENUE_BAND = RangeLabels(
    {50_000: "Venit mic", 200_000: "Venit mediu"}, top="Venit mare"
)


def label_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filtered flight's report labels for delay category, status, delay minutes and revenue."""
    return read_filtered(spark, data_dir).select(
        ROW_KEY,
        DELAY_LABEL("delay_category").alias("delay_label"),
        STATUS_LABEL("on_time_status").alias("status_label"),
        DELAY_BAND("delay_minutes").alias("delay_band"),
        REVENUE_BAND("revenue_usd").alias("revenue_band"),
    )


def apply_format_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all flights using the user-defined rules in ``format_rules``, and count them per column and label."""
    records = read_flights(spark, data_dir).select(*RECORD_COLUMNS)
    return count_by_label(records, read_table(spark, data_dir, "format_rules"))


def reference_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode route type, aircraft type and weather, returning each filtered flight's active design columns.

    Each variable's first level is the reference and has no column. Flights missing any of the three are excluded.
    """
    return dummy_encode(read_filtered(spark, data_dir), CATEGORICAL_EFFECTS, ROW_KEY)
