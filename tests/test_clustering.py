"""Test segmentation, fast clustering and silhouette scores for determinism and against reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from skyledger.operators import silhouette
from skyledger.operators.distances import nearest
from skyledger.operators.kmeans import point_cloud
from skyledger.operators.silhouette import ClusteringSweep, score_groupings
from skyledger.plans import quick_clusters, segments
from skyledger.storage.store import TableStore
from tests.support import brute_force as brute
from tests.support import invented
from tests.support.compare import assert_same_rows

SILHOUETTE_TOLERANCE = 0.005


def load_segment_features(data_dir: str) -> np.ndarray:
    return brute.standardise(
        brute.numbers(brute.load_cleaned_flights(data_dir), segments.FEATURES)
    )


def compute_nearest_centroid_accuracy(points: np.ndarray, labels: np.ndarray) -> float:
    nearest_indices = brute.compute_pairwise_distances(
        points, brute.compute_centroids(points, labels)
    ).argmin(axis=1)
    return np.mean(np.unique(labels)[nearest_indices] == labels)


def test_segmentation_labels_all_flights_using_best_k(spark, data_dir, tmp_path):
    points = load_segment_features(data_dir)

    labelled = (
        segments.flight_segmentation(spark, data_dir, output_dir=tmp_path)
        .orderBy("row_no")
        .toPandas()
    )

    labels = labelled.cluster_id.to_numpy()
    sweep = TableStore(spark, tmp_path).read("kmeans_sweep").collect()
    [best] = [row for row in sweep if row.is_best]
    assert best.silhouette == max(row.silhouette for row in sweep)
    assert set(labelled.chosen_k) == {best.k} and set(labels) == set(range(best.k))
    assert compute_nearest_centroid_accuracy(points, labels) >= 0.99
    assert best.wcss == approx(brute.wcss(points, labels))
    assert best.silhouette == approx(
        brute.silhouette(points, labels), abs=SILHOUETTE_TOLERANCE
    )


def test_sweep_wcss_is_close_to_best_of_ten_restarts(spark, data_dir):
    points = load_segment_features(data_dir)

    sweep = segments.kmeans_sweep(spark, data_dir).collect()

    assert [row.k for row in sweep] == list(range(2, 10))
    for row in sweep:
        assert row.wcss <= 1.02 * brute.compute_best_kmeans_wcss(points, row.k)


def test_segmentation_uses_explicit_k_and_is_independent_of_file_layout(
    spark, awkward_dir, tmp_path
):
    reordered_dir = invented.write_tables(
        tmp_path, files=2, flights=invented.make_edge_case_tables()["flights"][::-1]
    )

    first, second = (
        segments.flight_segmentation(spark, path, max_k=3, k=6)
        for path in (awkward_dir, reordered_dir)
    )

    assert {(row.chosen_k, row.cluster_id) for row in first.collect()} == {
        (6, label) for label in range(6)
    }
    assert_same_rows(first.collect(), second.collect())


def test_profiles_match_segment_means(spark, data_dir):
    values = brute.numbers(brute.load_cleaned_flights(data_dir), segments.FEATURES)

    profiles = segments.segment_profiles(spark, data_dir).toPandas()

    means = brute.numbers(profiles, segments.FEATURES)
    sizes = profiles.num_rows.to_numpy()
    assert profiles.cluster_id.tolist() == [0, 1, 2, 3] and sizes.sum() == len(values)
    assert np.average(means, axis=0, weights=sizes) == approx(values.mean(axis=0))
    points = brute.standardise(values)
    centroids = (means - values.mean(axis=0)) / values.std(axis=0)
    assert np.abs(
        np.bincount(brute.compute_pairwise_distances(points, centroids).argmin(axis=1))
        - sizes
    ).max() <= 0.01 * len(values)
    assert profiles.wcss.sum() == approx(
        points.size - sizes @ (centroids**2).sum(axis=1)
    )
    assert profiles.wcss.sum() <= 1.02 * brute.compute_best_kmeans_wcss(points, 4)


def test_scatter_points_aggregate_to_segment_profiles(spark, awkward_dir):
    axes = ("passengers", "delay_minutes")

    points = segments.segment_scatter(
        spark, awkward_dir, k=3, axes=axes, cells_per_deviation=2
    ).toPandas()

    aggregated = [
        (
            cluster_id,
            rows.num_rows.sum(),
            *np.average(rows[["x", "y"]], axis=0, weights=rows.num_rows),
        )
        for cluster_id, rows in points.groupby("cluster_id")
    ]
    profiles = segments.segment_profiles(spark, awkward_dir, k=3).toPandas()
    expected = brute.numbers(profiles, ["cluster_id", "num_rows", *axes])
    assert np.array(aggregated) == approx(expected)
    assert 3 < len(points) < points.num_rows.sum() / 4


def test_grouping_silhouette_matches_reference(spark, data_dir):
    flights = brute.load_cleaned_flights(data_dir)
    points = load_segment_features(data_dir)

    scores = segments.grouping_silhouette(spark, data_dir).collect()

    assert [row.group_column for row in scores] == list(segments.GIVEN_GROUPINGS)
    for row in scores:
        not_null = flights[row.group_column].notna().to_numpy()
        labels = flights[row.group_column][not_null].factorize()[0]
        assert (row.n_groups, row.n_rows) == (labels.max() + 1, len(labels))
        assert row.wcss == approx(brute.wcss(points[not_null], labels))
        assert row.silhouette == approx(
            brute.silhouette(points[not_null], labels), abs=SILHOUETTE_TOLERANCE
        )


def test_multi_pass_silhouette_matches_single_pass(spark, awkward_dir, monkeypatch):
    single_pass_scores = segments.grouping_silhouette(spark, awkward_dir).collect()
    monkeypatch.setattr(silhouette, "GROUPS_PER_PASS", 3)
    assert_same_rows(
        segments.grouping_silhouette(spark, awkward_dir).collect(), single_pass_scores
    )


def test_silhouette_is_zero_for_identical_points_across_groups(spark):
    df = spark.range(90).selectExpr(
        "id", "0.7D AS x", "0D AS y", "string(id % 3) AS label"
    )
    assert score_groupings(df, ["x", "y"], ["label"], "id").first().silhouette == 0


def generate_edge_case_clusterings():
    rng = np.random.default_rng(5)
    labels = rng.integers(3, size=600)
    yield pytest.param(
        rng.standard_t(1.5, size=(600, 3)) + 3 * labels[:, None],
        labels,
        id="heavy tails",
    )
    yield pytest.param(
        rng.integers(2, size=(600, 3)) + (labels[:, None] > 0),
        labels,
        id="few distinct rows",
    )
    yield pytest.param(
        rng.normal(size=(600, 3)), rng.integers(350, size=600), id="tiny groups"
    )
    yield pytest.param(
        rng.normal(size=(600, 3)) + 1e4 * (np.arange(600) == 0)[:, None],
        labels,
        id="one far row",
    )
    yield pytest.param(
        rng.normal(size=(600, 1)) + 9 * rng.integers(2, size=(600, 1)),
        labels,
        id="two humps",
    )
    points = [
        list(map(int, digits))
        for digits in "235425 223241 511513 453135 133222 214235 233421 552351".split()
    ]
    repeats = [42, 33, 31, 30, 19, 16, 26, 3]
    yield pytest.param(
        np.repeat(points, repeats, axis=0),
        np.repeat([0] * 6 + [1] * 2, repeats),
        id="eight clumps",
    )


@pytest.mark.parametrize(("values", "labels"), list(generate_edge_case_clusterings()))
def test_silhouette_matches_reference_on_edge_cases(spark, values, labels):
    points = brute.standardise(values)
    features = pd.DataFrame(points).add_prefix("x")
    df = spark.createDataFrame(
        features.assign(label=labels.astype(str), key=features.index)
    )

    score = score_groupings(df, list(features.columns), ["label"], "key").first()

    assert score.silhouette == approx(
        brute.silhouette(points, labels), abs=2 * SILHOUETTE_TOLERANCE
    )


@pytest.mark.parametrize("distinct_rows", [4, 9, 13, 40])
def test_silhouette_matches_reference_with_duplicate_points(spark, distinct_rows):
    rng = np.random.default_rng(distinct_rows)
    point_ids = rng.choice(distinct_rows, 200, p=rng.dirichlet([2] * distinct_rows))
    points = brute.standardise(
        rng.integers(1, 6, (distinct_rows, 6))[point_ids] + point_ids[:, None] / 100
    )
    groupings = {
        f"g{n}": rng.permutation(np.arange(distinct_rows) % (2 + n % 2))[point_ids]
        for n in range(12)
    }
    features = pd.DataFrame(points).add_prefix("x")
    df = spark.createDataFrame(
        features.assign(
            key=features.index, **{name: g.astype(str) for name, g in groupings.items()}
        )
    )

    scores = score_groupings(
        df, list(features.columns), list(groupings), "key"
    ).collect()
    with point_cloud(df, list(features.columns), "key", seed=1) as cloud:
        sweep = ClusteringSweep.run(cloud, [2, 3])

    assignments = [
        *groupings.values(),
        *(nearest(points, fit.centres) for fit in sweep.clusterings.values()),
    ]
    expected = [brute.silhouette(points, labels) for labels in assignments]
    actual = [*(row.silhouette for row in scores), *sweep.silhouettes.values()]
    assert actual == approx(expected, abs=SILHOUETTE_TOLERANCE)


def test_kmeans_finds_small_outlier_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(8)
    labels = np.repeat([0, 1, 2, 3], [60_000, 40_000, 20_000, 5])
    points = np.array([[0, 0], [6, 0], [0, 6], [400, 400]])[labels] + rng.normal(
        size=(len(labels), 2)
    )
    df = spark.createDataFrame(
        pa.table({"x": points[:, 0], "y": points[:, 1], "id": np.arange(len(points))})
    )

    with point_cloud(df, ["x", "y"], "id", seed=1) as cloud:
        fit = cloud.cluster_once(4)

    assert fit.sizes.min() == 5 and fit.wcss.sum() <= brute.wcss(points, labels)


def test_rare_points_among_duplicates_form_separate_clusters(spark):
    df = spark.range(100_000).selectExpr(
        "id", "double(IF(id < 2, id + 1, 0)) AS x", "0D AS y"
    )

    with point_cloud(df, ["x", "y"], "id", seed=1) as cloud:
        sweep = ClusteringSweep.run(cloud, range(2, 10))

    assert list(sweep.clusterings) == [2, 3]
    assert sorted(sweep.clusterings[3].sizes) == [1, 1, 99_998]


def test_nearest_is_numerically_stable_with_distant_centroids():
    centroids = np.array([[-1e15], [10.0], [20.0], [1e18]])
    assert nearest(np.array([[14.9], [15.1], [-1e15], [9e17]]), centroids).tolist() == [
        1,
        2,
        0,
        3,
    ]


def test_fast_clustering_keeps_flights_with_missing_values(spark, data_dir, tmp_path):
    flights = brute.load_filtered_flights(data_dir)
    points = brute.numbers(flights, quick_clusters.FEATURES)

    clustered = (
        quick_clusters.fast_clustering(spark, data_dir, output_dir=tmp_path)
        .orderBy("row_no")
        .toPandas()
    )

    labels = clustered.cluster_id.to_numpy()
    centroids = brute.compute_centroids(points, labels)
    distances = brute.compute_pairwise_distances(points, centroids)[
        np.arange(len(points)), labels - 1
    ]
    assert clustered.row_no.tolist() == flights.row_no.tolist() and set(labels) == {
        1,
        2,
        3,
        4,
    }
    assert compute_nearest_centroid_accuracy(points, labels) >= 0.99
    assert clustered.centre_distance.to_numpy() == approx(distances)
    assert TableStore(spark, tmp_path).read("clustered_flights").columns[:-2] == list(
        flights.columns
    )

    expected_stats = [
        (
            label,
            name,
            len(rows),
            int(rows[name].count()),
            *rows[name].astype(float).agg(["mean", "std", "min", "max"]),
        )
        for label, rows in flights.groupby(labels)
        for name in quick_clusters.FEATURES
    ]
    assert_same_rows(
        quick_clusters.fast_cluster_statistics(spark, data_dir).collect(),
        expected_stats,
    )

    centroid_dists = brute.compute_pairwise_distances(centroids, centroids) + np.diag(
        [np.inf] * 4
    )
    expected_summary = [
        (
            label,
            len(dists),
            np.sqrt(np.mean(dists**2)),
            dists.max(),
            int(centroid_dists[label - 1].argmin()) + 1,
            centroid_dists[label - 1].min(),
        )
        for label, dists in pd.Series(distances).groupby(labels)
    ]
    assert_same_rows(
        quick_clusters.fast_cluster_summary(spark, data_dir).collect(), expected_summary
    )


@pytest.mark.parametrize("settings", [{"max_k": 2}, {"max_k": 13}, {"k": 1}, {"k": 9}])
def test_rejects_out_of_range_cluster_counts(spark, settings):
    with pytest.raises(ValueError, match="must lie between"):
        segments.flight_segmentation(spark, "no such folder", **settings)
