"""Flight segmentation for the dashboard: k-means clustering on six standardised features of the cleaned flights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.distances import with_nearest_centre
from skyledger.operators.kmeans import Clustering, PointCloud, point_cloud
from skyledger.operators.scaling import (
    ScalerParams,
    fit_scalers,
    scale_model_inputs,
    scaled_column_names,
)
from skyledger.operators.silhouette import ClusteringSweep, score_groupings
from skyledger.operators.small_tables import create_inline_table
from skyledger.plans.treatments import read_cleaned
from skyledger.schema import CATEGORICAL_COLUMNS, DEFAULT_SEED, ROW_KEY
from skyledger.settings import require_between, require_choice, require_positive
from skyledger.storage.store import TableStore

FEATURES = (
    "revenue_usd",
    "passengers",
    "delay_minutes",
    "fuel_consumption_liters",
    "customer_rating",
    "ticket_price_usd",
)
GIVEN_GROUPINGS = ("route_type", "aircraft_type", "delay_category")

# Dashboard options and their defaults.
MAX_K_RANGE = (3, 12)
K_RANGE = (2, 8)
DEFAULT_MAX_K = 9
DEFAULT_K = 4
DEFAULT_AXES = ("revenue_usd", "delay_minutes")

SCATTER_CELLS_PER_DEVIATION = 10

_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def flight_segmentation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_k: int = DEFAULT_MAX_K,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each flight to one of ``k`` clusters, defaulting to the k with the best silhouette score.

    Writes ``segmented_flights``, ``kmeans_sweep`` (within-cluster sum of squares and silhouette score per k), and
    ``segment_centres``, ``segment_profiles`` and ``segment_scatter`` in original units.
    """
    _validate_settings(max_k, k)
    cleaned = read_cleaned(spark, data_dir, FEATURES)
    store = TableStore(spark, output_dir)
    stored_tables = publish_segments(cleaned, store, max_k=max_k, k=k, seed=seed)
    return stored_tables["segmented_flights"].select(ROW_KEY, "chosen_k", "cluster_id")


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = DEFAULT_MAX_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the elbow and silhouette curves for k from 2 to ``max_k``, flagging the best silhouette score."""
    _validate_settings(max_k=max_k)
    standardised, _ = _standardise(read_cleaned(spark, data_dir, FEATURES))
    with _build_point_cloud(standardised, seed) as points:
        return ClusteringSweep.run(points, range(2, max_k + 1)).table(spark)


def segment_profiles(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Profile ``k`` clusters by size, feature means in original units and within-cluster sum of squares (WCSS)."""
    _validate_settings(k=k)
    standardised, scales = _standardise(read_cleaned(spark, data_dir, FEATURES))
    with _build_point_cloud(standardised, seed) as points:
        return _build_cluster_profiles(spark, points.cluster_once(k), scales)


def segment_scatter(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    axes: Sequence[str] = DEFAULT_AXES,
    cells_per_deviation: int = SCATTER_CELLS_PER_DEVIATION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return scatter plot data for the ``segment_profiles`` clusters on two axes, binned to keep the output small.

    Flights in the same cluster and grid cell are aggregated into one point at their mean, weighted by row count.
    """
    _validate_settings(k=k, axes=axes)
    require_positive("cells_per_deviation", cells_per_deviation)
    standardised, scales = _standardise(read_cleaned(spark, data_dir, FEATURES))
    with _build_point_cloud(standardised, seed) as points:
        labelled = with_nearest_centre(
            standardised, points.features, points.cluster_once(k).centres
        )
    return _bin_scatter_points(labelled, scales, axes, cells_per_deviation)


def grouping_silhouette(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = GIVEN_GROUPINGS
) -> DataFrame:
    """Compute the silhouette score and WCSS of each categorical grouping, as a baseline for the clusters."""
    require_choice("category", columns, CATEGORICAL_COLUMNS)
    standardised, _ = _standardise(read_cleaned(spark, data_dir, FEATURES))
    return score_groupings(
        standardised, scaled_column_names(FEATURES), columns, ROW_KEY
    )


def publish_segments(
    cleaned: DataFrame,
    store: TableStore,
    *,
    max_k: int = DEFAULT_MAX_K,
    k: int | None = None,
    axes: Sequence[str] = DEFAULT_AXES,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Write the segmentation tables: profiles, centres, sweep metrics, labelled flights and scatter plot data.

    An explicit ``k`` is added to the sweep so that its WCSS and silhouette score are also reported.
    """
    _validate_settings(max_k, k, axes)
    spark = store.spark
    standardised, scales = _standardise(cleaned)
    with _build_point_cloud(standardised, seed) as points:
        sweep = ClusteringSweep.run(points, sorted({*range(2, max_k + 1), k or max_k}))
        target_k = k or sweep.best_k or 1
        # The sweep omits any k above the number of distinct rows; each distinct row then forms its own cluster.
        clustering = sweep.clusterings.get(target_k) or points.cluster_once(target_k)
    labelled = with_nearest_centre(
        standardised, scaled_column_names(FEATURES), clustering.centres
    )
    centres = [
        (cluster_id, *_inverse_scale(centre, scales))
        for cluster_id, centre in enumerate(clustering.centres)
    ]
    stored_tables = store.replace_all(
        {
            "segment_profiles": _build_cluster_profiles(spark, clustering, scales),
            "segment_centres": create_inline_table(
                spark, centres, f"cluster_id int, {_FEATURE_SCHEMA}"
            ),
            "kmeans_sweep": sweep.table(spark),
            "segmented_flights": labelled.select(
                ROW_KEY, F.lit(clustering.k).alias("chosen_k"), "cluster_id", *FEATURES
            ),
        }
    )
    scatter = _bin_scatter_points(
        stored_tables["segmented_flights"], scales, axes, SCATTER_CELLS_PER_DEVIATION
    )
    return {
        **stored_tables,
        "segment_scatter": store.replace("segment_scatter", scatter),
    }


def _validate_settings(
    max_k: int = DEFAULT_MAX_K, k: int | None = None, axes: Sequence[str] = DEFAULT_AXES
) -> None:
    require_between("max_k", max_k, *MAX_K_RANGE)
    if k is not None:
        require_between("k", k, *K_RANGE)
    require_choice("axis", axes, FEATURES)
    if len(axes) != 2:
        raise ValueError(f"Choose two axes, not {len(axes)}.")


def _standardise(cleaned: DataFrame) -> tuple[DataFrame, Mapping[str, ScalerParams]]:
    scales = fit_scalers(cleaned, FEATURES)
    return scale_model_inputs(cleaned, scales), scales


def _build_point_cloud(
    standardised: DataFrame, seed: int
) -> AbstractContextManager[PointCloud]:
    return point_cloud(standardised, scaled_column_names(FEATURES), ROW_KEY, seed)


def _inverse_scale(
    point: np.ndarray, scales: Mapping[str, ScalerParams]
) -> list[float | None]:
    return [scales[name].restore(z_score) for name, z_score in zip(FEATURES, point)]


def _build_cluster_profiles(
    spark: SparkSession, clustering: Clustering, scales: Mapping[str, ScalerParams]
) -> DataFrame:
    clusters = enumerate(
        zip(clustering.sizes.tolist(), clustering.means, clustering.wcss)
    )
    rows = [
        (cluster_id, size, *_inverse_scale(mean, scales), wcss)
        for cluster_id, (size, mean, wcss) in clusters
    ]
    return create_inline_table(
        spark, rows, f"cluster_id int, num_rows bigint, {_FEATURE_SCHEMA}, wcss double"
    )


def _bin_scatter_points(
    labelled: DataFrame,
    scales: Mapping[str, ScalerParams],
    axes: Sequence[str],
    resolution: int,
) -> DataFrame:
    bin_cols = [
        F.floor(F.expr(scales[axis].standardised_sql(axis)) * resolution)
        for axis in axes
    ]
    agg_exprs = (
        F.avg(axes[0]).alias("x"),
        F.avg(axes[1]).alias("y"),
        F.count("*").alias("num_rows"),
    )
    return (
        labelled.groupBy("cluster_id", *bin_cols)
        .agg(*agg_exprs)
        .select("cluster_id", "x", "y", "num_rows")
    )
