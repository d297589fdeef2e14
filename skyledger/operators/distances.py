"""Euclidean distances from rows to cluster centres, computed on NumPy blocks or as Spark expressions.

Rows and centres may have missing values. The squared distance is then computed over the m of d features present in
both and scaled by d / m. The distance is infinite if they have no features in common.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.literals import number, quoted


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per point and one column per centre."""
    total = np.zeros((len(centres), len(points)))
    for values, coordinates in zip(np.ascontiguousarray(points.T), centres.T):
        total += np.fmax((values - coordinates[:, None]) ** 2, 0)
    num_shared = (1.0 - np.isnan(centres)) @ (1.0 - np.isnan(points)).T
    return np.divide(
        total * points.shape[1],
        num_shared,
        out=np.full_like(total, np.inf),
        where=num_shared > 0,
    ).T


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    if np.isnan(points.sum() + centres.sum()):
        return squared_distances(points, centres).argmin(axis=1)
    # With no missing values, one matrix product compares squared distances relative to the median of the centres.
    median = np.sort(centres, axis=0)[len(centres) // 2]
    offsets = centres - median
    scores = points @ offsets.T
    scores -= (offsets * (centres + median) / 2).sum(axis=1)
    return scores.argmax(axis=1)


def with_nearest_centre(
    df: DataFrame, features: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add ``cluster_id``, the 0-based index of the nearest centre (lowest on ties), or null if there are no centres."""
    if not len(centres):
        return df.withColumn("cluster_id", F.lit(None).cast("int"))
    candidates = []
    for index, centre in enumerate(centres):
        coordinates = {
            name: number(value)
            for name, value in zip(features, centre)
            if not np.isnan(value)
        }
        # If no centre has missing values, all share the same features with a row, so scaling would not change the order.
        distance = _squared_distance_sql(
            coordinates, len(features) if np.isnan(centres).any() else None
        )
        candidates.append(f"struct({distance} AS distance, {index} AS index)")
    # Make the id non-nullable so that a downstream aggregation does not recompute it for a null check.
    return df.withColumn(
        "cluster_id",
        F.expr(f"coalesce(array_min(array({', '.join(candidates)})).index, 0)"),
    )


def distance_to_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return each row's distance to the centre identified by its ``cluster_id``."""
    if not len(centres):
        return F.lit(None).cast("double")
    coordinates = {
        name: f"array({', '.join(number(None if np.isnan(value) else value) for value in values)})[cluster_id]"
        for name, values in zip(features, centres.T)
    }
    return F.expr(f"sqrt({_squared_distance_sql(coordinates, len(features))})")


def _squared_distance_sql(
    coordinates: Mapping[str, str], num_features: int | None
) -> str:
    diffs = [f"{quoted(name)} - {value}" for name, value in coordinates.items()]
    total = " + ".join(f"coalesce(pow({diff}, 2), 0D)" for diff in diffs) or "0D"
    if num_features is None:
        return total
    num_shared = " + ".join(f"int({diff} IS NOT NULL)" for diff in diffs) or "0"
    return (
        f"coalesce(try_divide(({total}) * {num_features}, {num_shared}), double('inf'))"
    )
