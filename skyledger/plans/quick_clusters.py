"""Fast clustering for the batch report: k-means on five unscaled features of the filtered flights.

Rows with missing values are kept. Their distance is computed over the non-null features and rescaled to all five.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.distances import (
    distance_to_centre,
    squared_distances,
    with_nearest_centre,
)
from skyledger.operators.kmeans import Clustering, point_cloud
from skyledger.operators.profiling import basic_statistics_by
from skyledger.operators.small_tables import create_inline_table
from skyledger.operators.summaries import summarise
from skyledger.plans.treatments import read_filtered
from skyledger.schema import DEFAULT_SEED, ROW_KEY
from skyledger.settings import require_positive
from skyledger.storage.store import TableStore

FEATURES = (
    "revenue_usd",
    "passengers",
    "delay_minutes",
    "fuel_consumption_liters",
    "customer_rating",
)
CLUSTERS = 4


def fast_clustering(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    k: int = CLUSTERS,
) -> DataFrame:
    """Assign each flight to one of ``k`` clusters, numbered from 1, and compute its distance to the cluster mean.

    Writes ``clustered_flights`` with all prepared columns.
    """
    filtered = read_filtered(spark, data_dir)
    clustered = TableStore(spark, output_dir).replace(
        "clustered_flights", _with_clusters(filtered, _fit(filtered, k))
    )
    return clustered.select(ROW_KEY, "cluster_id", "centre_distance")


def fast_cluster_statistics(
    spark: SparkSession, data_dir: str, *, k: int = CLUSTERS
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each feature per cluster."""
    filtered = read_filtered(spark, data_dir)
    return basic_statistics_by(
        _with_clusters(filtered, _fit(filtered, k)), ["cluster_id"], FEATURES
    )


def fast_cluster_summary(
    spark: SparkSession, data_dir: str, *, k: int = CLUSTERS
) -> DataFrame:
    """Report each cluster's dispersion and distance to the nearest other cluster, to assess separation."""
    filtered = read_filtered(spark, data_dir)
    clustering = _fit(filtered, k)
    return _compute_cluster_separation(_with_clusters(filtered, clustering), clustering)


def publish_quick_clusters(filtered: DataFrame, store: TableStore) -> None:
    """Write the clustered flights, per-cluster statistics and cluster summary."""
    clustering = _fit(filtered, CLUSTERS)
    clustered = store.replace("clustered_flights", _with_clusters(filtered, clustering))
    store.replace_all(
        {
            "fast_cluster_statistics": basic_statistics_by(
                clustered, ["cluster_id"], FEATURES
            ),
            "fast_cluster_summary": _compute_cluster_separation(clustered, clustering),
        }
    )


def _fit(filtered: DataFrame, k: int) -> Clustering:
    require_positive("k", k)
    with point_cloud(filtered, FEATURES, ROW_KEY, DEFAULT_SEED) as points:
        return points.cluster_once(k)


def _with_clusters(filtered: DataFrame, clustering: Clustering) -> DataFrame:
    assigned = with_nearest_centre(filtered, FEATURES, clustering.centres)
    with_distance = assigned.withColumn(
        "centre_distance", distance_to_centre(FEATURES, clustering.means)
    )
    return with_distance.withColumn("cluster_id", F.col("cluster_id") + 1)


def _compute_cluster_separation(
    clustered: DataFrame, clustering: Clustering
) -> DataFrame:
    centroid_distances = np.sqrt(squared_distances(clustering.means, clustering.means))
    np.fill_diagonal(centroid_distances, np.inf)
    nearest_clusters = [
        (
            cluster_id,
            int(row.argmin()) + 1 if np.isfinite(row).any() else None,
            row.min(),
        )
        for cluster_id, row in enumerate(centroid_distances, 1)
    ]
    dispersion = summarise(
        clustered,
        ["cluster_id"],
        num_rows="count(*)",
        rms_distance="sqrt(avg(centre_distance * centre_distance))",
        max_distance="max(centre_distance)",
    )
    schema = "cluster_id int, nearest_cluster int, distance_to_nearest double"
    return dispersion.join(
        create_inline_table(clustered.sparkSession, nearest_clusters, schema),
        "cluster_id",
    )
