"""Score feed messages with models trained on historical flights, deduplicating redeliveries.

Each model is trained on the first run and saved with its preprocessing model. Every run, including the first, loads
the saved copy, so results are stable across restarts. To retrain, run the job with a new output directory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.literals import array_literal
from skyledger.operators.distances import distance_to_centre, with_nearest_centre
from skyledger.operators.kmeans import point_cloud
from skyledger.operators.logistic import LogisticModel
from skyledger.operators.preparation import PreprocessingModel
from skyledger.operators.scaling import scale_model_inputs, scaled_column_names
from skyledger.operators.small_tables import create_inline_table
from skyledger.plans.delay_prediction import (
    DEFAULT_PREDICTORS,
    fit_delay_models,
    with_prediction,
)
from skyledger.plans.segments import DEFAULT_K, FEATURES
from skyledger.plans.treatments import clean_flights, fit_cleaning
from skyledger.schema import DEFAULT_SEED, LONG_TAILED_MEASURES, MESSAGE_KEY, ROW_KEY
from skyledger.sources.tables import read_flights, stream_table
from skyledger.storage.store import TableStore
from skyledger.streaming.redeliveries import deduplicate_stream
from skyledger.streaming.runner import append_to_table

# Written after the preprocessing tables, so its presence marks the model directory as complete.
MODEL_TABLE = "model"

# Feature order of a stored cluster centre.
CENTRE_FEATURES = (
    *LONG_TAILED_MEASURES,
    *(name for name in FEATURES if name not in LONG_TAILED_MEASURES),
)


def stream_delay_scoring(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict each message's delay probability with a classifier trained on all historical flights.

    Messages with a category unseen in training get a null score. Saves the model to ``delay_model`` and appends to
    ``delay_scores``.
    """
    feed = stream_table(spark, data_dir, "flight_feed")
    store = TableStore(spark, output_dir)
    model_store = TableStore(spark, store.path("delay_model"))
    if not model_store.has(MODEL_TABLE):
        train_df = _fit_preprocessing(
            read_flights(spark, data_dir), DEFAULT_PREDICTORS, model_store
        )
        [model] = fit_delay_models(train_df, DEFAULT_PREDICTORS)
        model_store.replace(MODEL_TABLE, model.table(spark))
    model = LogisticModel.from_table(model_store.read(MODEL_TABLE))
    scores = with_prediction(
        _apply_preprocessing(feed, DEFAULT_PREDICTORS, model_store), model
    )
    deduplicated_scores = deduplicate_stream(
        scores.select(MESSAGE_KEY, "probability", "predicted")
    )
    return append_to_table(deduplicated_scores, store, "delay_scores")


def stream_segment_assignment(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign each message to the nearest of four historical flight clusters, adding the centre and its distance.

    Centres are vectors of z-scores for ``CENTRE_FEATURES``. Saves the centres to ``segment_model`` and appends to
    ``segment_assignments``.
    """
    feed = stream_table(spark, data_dir, "flight_feed")
    store = TableStore(spark, output_dir)
    model_store = TableStore(spark, store.path("segment_model"))
    scaled_columns = scaled_column_names(CENTRE_FEATURES)
    if not model_store.has(MODEL_TABLE):
        train_df = _fit_preprocessing(
            read_flights(spark, data_dir), CENTRE_FEATURES, model_store
        )
        with point_cloud(train_df, scaled_columns, ROW_KEY, DEFAULT_SEED) as points:
            centre_rows = enumerate(points.cluster_once(DEFAULT_K).means.tolist())
        model_store.replace(
            MODEL_TABLE,
            create_inline_table(
                spark, centre_rows, "cluster_id int, centre array<double>"
            ),
        )
    centres = np.array(
        [row.centre for row in sorted(model_store.read(MODEL_TABLE).collect())]
    )
    assignments = with_nearest_centre(
        _apply_preprocessing(feed, CENTRE_FEATURES, model_store),
        scaled_columns,
        centres,
    ).select(
        MESSAGE_KEY,
        "cluster_id",
        array_literal(centres.tolist(), "array<array<double>>")[
            F.col("cluster_id")
        ].alias("centre"),
        distance_to_centre(scaled_columns, centres).alias("centre_distance"),
    )
    return append_to_table(
        deduplicate_stream(assignments), store, "segment_assignments"
    )


def _fit_preprocessing(
    flights: DataFrame, features: Sequence[str], model_store: TableStore
) -> DataFrame:
    """Fit and save the cleaning and scaling parameters, and return the preprocessed flights."""
    preprocessor = fit_cleaning(flights, features).with_scales(
        flights, features, ROW_KEY
    )
    model_store.replace_all(preprocessor.tables(model_store))
    return scale_model_inputs(clean_flights(flights, preprocessor), preprocessor.scales)


def _apply_preprocessing(
    feed: DataFrame, features: Sequence[str], model_store: TableStore
) -> DataFrame:
    preprocessor = PreprocessingModel.load(model_store, features)
    return scale_model_inputs(
        preprocessor.clean(feed, MESSAGE_KEY), preprocessor.scales
    )
