"""Build and write the prepared tables and their fitted preprocessing parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.values import finite_sql
from skyledger.operators.encoding import CodeBook, encoded_column_names
from skyledger.operators.preparation import (
    CODE_TABLE,
    PARAMETER_TABLE,
    PreprocessingModel,
    build_parameter_report,
)
from skyledger.operators.scaling import apply_scalers, scaled_column_names
from skyledger.operators.summaries import summarise_columns
from skyledger.plans.treatments import (
    clean_flights,
    normalise_flights,
    fit_cleaning,
    read_filtered,
)
from skyledger.schema import (
    CATEGORICAL_COLUMNS,
    MEASURES,
    MESSAGE_KEY,
    RECORD_COLUMNS,
    ROW_KEY,
)
from skyledger.sources.tables import read_flights, read_table
from skyledger.storage.store import TableStore

CLEANED_TABLE = "prepare_imputed"
FILTERED_TABLE = "prepare_filtered"

_CODES = encoded_column_names(CATEGORICAL_COLUMNS)
_Z_SCORES = scaled_column_names(MEASURES)


def prepare_imputed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard table: cleaned flights with label codes, z-scores, delay flag and route.

    Writes ``prepare_imputed``, ``preparation_parameters`` and ``category_codes``.
    """
    return publish_cleaned(read_flights(spark, data_dir), TableStore(spark, output_dir))


def prepare_filtered(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the batch report table: flights with passengers, plus features such as route, log delay and load ratio.

    The operations index sums the square roots of delay, revenue and fuel. Writes ``prepare_filtered``.
    """
    return TableStore(spark, output_dir).replace(
        FILTERED_TABLE, read_filtered(spark, data_dir)
    )


def preparation_parameters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit each measure's fill value, IQR fences, mean and standard deviation, and count imputed and clipped values.

    Writes ``preparation_parameters``.
    """
    flights = read_flights(spark, data_dir)
    report = build_parameter_report(flights, fit_cleaning(flights, MEASURES).repairs)
    return TableStore(spark, output_dir).replace(PARAMETER_TABLE, report)


def category_codes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the label encoding table: each category value's rank within its column, in code point order.

    Writes ``category_codes``.
    """
    codebook = CodeBook.learn(read_flights(spark, data_dir), CATEGORICAL_COLUMNS)
    return TableStore(spark, output_dir).replace(CODE_TABLE, codebook.table)


def prepare_new_flights(
    spark: SparkSession, data_dir: str, *, learned_dir: str | None = None
) -> DataFrame:
    """Standardise and label-encode each feed message using parameters fitted only on historical flights.

    Unseen categories are encoded as null. ``learned_dir`` is a directory containing saved
    ``preparation_parameters`` and ``category_codes``; if omitted, they are fitted on the flights first.
    """
    if learned_dir is None:
        preprocessor = _fit_full_preprocessing(read_flights(spark, data_dir))
    else:
        preprocessor = PreprocessingModel.load(
            TableStore(spark, learned_dir), [*MEASURES, *_CODES]
        )
    cleaned = preprocessor.clean(
        read_table(spark, data_dir, "flight_feed"), MESSAGE_KEY
    )
    prepared = apply_scalers(cleaned, preprocessor.scales).select(
        MESSAGE_KEY, *_Z_SCORES, *_CODES
    )
    return prepared.dropDuplicates([MESSAGE_KEY])


def preparation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare KPIs across the raw, imputed, clipped and filtered flights.

    This explains why the dashboard and batch report totals differ. All four variants are aggregated in one scan.
    """
    flights = read_flights(spark, data_dir)
    cleaning_rules = fit_cleaning(
        flights, ["revenue_usd", "passengers", "delay_minutes", "customer_rating"]
    ).repairs
    stages = {
        "raw": ("true", finite_sql),
        "filled": ("true", lambda measure: cleaning_rules[measure].filled_sql(measure)),
        "clipped": (
            "true",
            lambda measure: cleaning_rules[measure].repaired_sql(measure),
        ),
        "filtered": ("passengers > 0", finite_sql),
    }

    def build_kpi_expressions(stage: str) -> dict[str, str]:
        predicate, value_sql = stages[stage]
        aggregates = {
            "num_rows": "count(*)",
            "total_revenue": f"sum({value_sql('revenue_usd')})",
            "total_passengers": f"sum({value_sql('passengers')})",
            "avg_delay": f"avg({value_sql('delay_minutes')})",
            "avg_rating": f"avg({value_sql('customer_rating')})",
        }
        return {
            name: f"{aggregate} FILTER (WHERE {predicate})"
            for name, aggregate in aggregates.items()
        }

    return summarise_columns(
        flights, list(stages), build_kpi_expressions, label="treatment"
    )


def publish_cleaned(flights: DataFrame, store: TableStore) -> DataFrame:
    """Write the fully cleaned flights and preprocessing parameters, and return the stored flights."""
    preprocessor = _fit_full_preprocessing(flights)
    scaled = apply_scalers(
        clean_flights(normalise_flights(flights), preprocessor), preprocessor.scales
    )
    prepared = scaled.select(
        ROW_KEY, *RECORD_COLUMNS, *_CODES, *_Z_SCORES, "is_delayed", "route"
    )
    return store.replace_all({CLEANED_TABLE: prepared, **preprocessor.tables(store)})[
        CLEANED_TABLE
    ]


def _fit_full_preprocessing(flights: DataFrame) -> PreprocessingModel:
    return fit_cleaning(flights, [*MEASURES, *_CODES]).with_scales(
        flights, MEASURES, ROW_KEY
    )
