"""Naive in-memory reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from skyledger.plans.prepared_sql import PREPARE_FILTERED, PREPARE_IMPUTED
from tests.support.compare import connect_duckdb


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def load_cleaned_flights(data_dir: str) -> pd.DataFrame:
    return query_to_pandas(f"{PREPARE_IMPUTED} ORDER BY row_no", data_dir)


def load_filtered_flights(data_dir: str) -> pd.DataFrame:
    return query_to_pandas(f"{PREPARE_FILTERED} ORDER BY row_no", data_dir)


def parse_csv_line(line: str) -> list[str] | None:
    """Parse an RFC 4180 line character by character. Return its fields, or None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def numbers(df: pd.DataFrame, columns) -> np.ndarray:
    return df[list(columns)].astype(float).to_numpy()


def standardise(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / values.std(axis=0)


def add_intercept(values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(values)), values])


def least_squares(
    design: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit ordinary least squares and return the coefficients, their standard errors and the residuals."""
    coefficients = np.linalg.lstsq(design, target, rcond=None)[0]
    residuals = target - design @ coefficients
    variance = residuals @ residuals / (len(target) - design.shape[1])
    return (
        coefficients,
        np.sqrt(variance * (np.linalg.pinv(design) ** 2).sum(axis=1)),
        residuals,
    )


def compute_t_p_value(statistic: float, dof: int) -> float:
    """Compute the two-sided p-value by integrating Student's t density with Simpson's rule."""
    grid, step = np.linspace(0, min(abs(statistic), 1000), 200_001, retstep=True)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    density = scale * (1 + grid**2 / dof) ** (-(dof + 1) / 2)
    return 1 - 2 * step / 3 * (density[:-2:2] + 4 * density[1::2] + density[2::2]).sum()


def zero_small_p_value(p_value: float) -> float:
    return 0.0 if p_value < 1e-4 else p_value


def predict_probabilities(design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-design @ coefficients))


def information(design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    probabilities = predict_probabilities(design, coefficients)
    return design.T @ (design * (probabilities * (1 - probabilities))[:, None])


def fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray, c_value: float = math.inf
) -> np.ndarray:
    """Return the coefficients that minimise the L2-regularised log loss, using Newton's method."""
    penalty = np.diag([0.0] + [1 / c_value] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        gradient = (
            design.T @ (labels - predict_probabilities(design, coefficients))
            - penalty @ coefficients
        )
        coefficients += np.linalg.solve(
            information(design, coefficients) + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return coefficients


def compute_concordance_rates(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the concordant and tied fractions of all positive-negative pairs."""
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((score_diffs > 1e-13).mean()), float(
        (np.abs(score_diffs) <= 1e-13).mean()
    )


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    concordant, tied = compute_concordance_rates(scores, labels)
    return concordant + tied / 2


def compute_pairwise_distances(
    points: np.ndarray, other_points: np.ndarray
) -> np.ndarray:
    """Compute pairwise Euclidean distances, skipping NaN features and rescaling to the full feature count."""
    return np.sqrt(
        np.nanmean((points[:, None] - other_points) ** 2, axis=2) * points.shape[1]
    )


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [np.nanmean(points[labels == label], axis=0) for label in np.unique(labels)]
    )


def wcss(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return float(sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters))


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = []
    for point, cluster_id in zip(points, cluster_ids):
        sums = np.bincount(cluster_ids, np.linalg.norm(points - point, axis=1))
        within = sums[cluster_id] / max(sizes[cluster_id] - 1, 1)
        between = np.delete(sums / sizes, cluster_id).min()
        scores.append(
            0
            if sizes[cluster_id] == 1 or within == between
            else (between - within) / max(within, between)
        )
    return float(np.mean(scores))


def compute_best_kmeans_wcss(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares across ten k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = compute_pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        labels = None
        while not np.array_equal(
            labels,
            labels := compute_pairwise_distances(points, centroids).argmin(axis=1),
        ):
            centroids = compute_centroids(points, labels)
        costs.append(wcss(points, labels))
    return min(costs)
