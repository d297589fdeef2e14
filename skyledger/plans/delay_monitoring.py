"""Monitor how the delay classifier trained on historical flights performs on new flights from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.values import strict_cast
from skyledger.operators.encoding import CODE_SUFFIX
from skyledger.operators.evaluation import auc_per_group
from skyledger.operators.ordering import get_latest_per_key
from skyledger.operators.scaling import scale_model_inputs
from skyledger.operators.summaries import summarise
from skyledger.plans.delay_prediction import (
    DEFAULT_PREDICTORS,
    fit_delay_models,
    with_prediction,
)
from skyledger.plans.treatments import clean_flights, fit_cleaning, with_delay_flag
from skyledger.schema import MESSAGE_KEY, ROW_KEY
from skyledger.sources.tables import read_flights, read_table
from skyledger.storage.workspace import checkpoint


def delay_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's mean probability, accuracy and AUC for each week's new flights.

    Uses the same model that scores the feed, trained only on the flights table. A flight is new if its id is not in
    that table, and is deduplicated to its latest message. Flights with a category unseen in training are counted but
    not scored. Weeks start on Monday; flights without a valid date are grouped under a null week.
    """
    history = read_flights(spark, data_dir)
    feed = read_table(spark, data_dir, "flight_feed")
    preprocessor = fit_cleaning(history, DEFAULT_PREDICTORS).with_scales(
        history, DEFAULT_PREDICTORS, ROW_KEY
    )
    [model] = fit_delay_models(
        scale_model_inputs(clean_flights(history, preprocessor), preprocessor.scales),
        DEFAULT_PREDICTORS,
    )

    version_columns = ("sent_at", MESSAGE_KEY)
    input_columns = [name.removesuffix(CODE_SUFFIX) for name in DEFAULT_PREDICTORS]
    messages = feed.select(
        "flight_id", *version_columns, "flight_date", "on_time_status", *input_columns
    )
    new_flights = get_latest_per_key(messages, "flight_id", version_columns).join(
        history.select("flight_id").distinct(), "flight_id", "anti"
    )
    prepared = scale_model_inputs(
        with_delay_flag(preprocessor.clean(new_flights, MESSAGE_KEY)),
        preprocessor.scales,
    )
    week_start = F.trunc(strict_cast("flight_date", "date"), "week").alias("week_start")
    scored = checkpoint(
        with_prediction(prepared, model).select(
            week_start, "is_delayed", "probability", "predicted"
        )
    )

    weekly_metrics = summarise(
        scored,
        ["week_start"],
        keep_null_keys=True,
        num_flights="count(*)",
        n_scored="count(probability)",
        n_delayed="count_if(probability IS NOT NULL AND is_delayed = 1)",
        mean_probability="avg(probability)",
        accuracy="avg(int(predicted = is_delayed))",
    )
    weekly_auc = auc_per_group(
        scored, "week_start", "probability", "is_delayed"
    ).withColumnRenamed("week_start", "week")
    return weekly_metrics.join(weekly_auc, F.expr("week_start <=> week"), "left").drop(
        "week"
    )
